"""Back up and restore tables as compressed CSV, with one directory per table."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from tickerloom.sources.csv_files import read_csv, write_csv
from tickerloom.sources.files import Folder
from tickerloom.sources.store import Store
from tickerloom.tables import TableSpec

_log = logging.getLogger(__name__)


def _get_export_name(table: TableSpec) -> str:
    return f"{table.name}.csv"


def export_tables(store: Store, tables: Iterable[TableSpec], backup_dir: str) -> None:
    """Write each table to ``<backup_dir>/<table>.csv``. Existing backups are never overwritten."""
    for table in tables:
        write_csv(store.read(table), f"{backup_dir}/{_get_export_name(table)}")


def restore_tables(
    store: Store, tables: Iterable[TableSpec], backup_dir: str
) -> list[TableSpec]:
    """Overwrite each table from its export, and return the tables skipped for having no export.

    An incomplete export is treated as missing.
    """
    folder = Folder(store.spark, backup_dir)
    skipped = []
    for table in tables:
        name = _get_export_name(table)
        entries = folder.names(name)
        if entries and "_temporary" not in entries:
            store.replace(
                table, read_csv(store.spark, f"{folder.path}/{name}", table.ddl)
            )
        else:
            _log.warning(
                "no export %s in %s; the table is left as it is", name, folder.path
            )
            skipped.append(table)
    return skipped
