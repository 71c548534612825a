"""Quarantine for rejected rows, so that a single bad record never fails a load."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.jobs.journal import step
from tickerloom.operators.sets import union_all
from tickerloom.sources.store import Store
from tickerloom.tables import QUARANTINE

_log = logging.getLogger(__name__)


@step("quarantine")
def quarantine(store: Store, source: str, *rejected: DataFrame) -> None:
    """Write rejected rows with their ``reason``, serializing the remaining columns as JSON.

    Rows already quarantined for the same reason are skipped. Each row is deduplicated only against
    records from the same source and, if it has a ``date``, the same year.
    """
    records = union_all(
        df.select(
            F.lit(source).alias("source"),
            "reason",
            F.to_json(F.struct(*df.drop("reason").columns)).alias("record"),
        )
        for df in rejected
    )
    inserted = store.insert_missing(QUARANTINE, records)
    if _log.isEnabledFor(logging.INFO):
        _log.info("quarantined %d new rows of %s", inserted.count(), source)
