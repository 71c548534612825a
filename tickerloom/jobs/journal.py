"""Job logging to the ``app_logs`` table, and job health summaries built from it."""

from __future__ import annotations

import datetime
import functools
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.columns import alias_columns
from tickerloom.functions.text import find_all
from tickerloom.operators.joins import join_null_safe, salted_join
from tickerloom.scratch import materialize
from tickerloom.sources.store import Store
from tickerloom.tables import APP_LOGS, COMPANY

Job = TypeVar("Job", bound=Callable)

_STEP_NOTE_PREFIX = "in step "
_is_logged: ContextVar[bool] = ContextVar(
    "whether a caller logs this job", default=False
)


@contextmanager
def logged(
    store: Store, action: str, success_message: str = "finished"
) -> Iterator[None]:
    """Log the outcome of the block, including the failing ``step`` if it raises.

    When blocks are nested, only the outermost one logs, so a job writes a single entry regardless
    of how it is invoked.
    """
    if _is_logged.get():
        yield
        return
    token = _is_logged.set(True)
    try:
        yield
    except Exception as error:
        steps = [
            note
            for note in getattr(error, "__notes__", ())
            if note.startswith(_STEP_NOTE_PREFIX)
        ]
        failed_step = steps[0] if steps else f"{_STEP_NOTE_PREFIX}'{action}'"
        write_log(store, action, "ERROR", f"failed {failed_step}: {error}")
        raise
    finally:
        _is_logged.reset(token)
    write_log(store, action, "INFO", success_message)


def logged_job(action: str) -> Callable[[Job], Job]:
    """Decorate a job to log its outcome under ``action``. Its first argument must be the store."""

    def decorator(func: Job) -> Job:
        @functools.wraps(func)
        def wrapper(store: Store, *args: object, **kwargs: object) -> object:
            with logged(store, action):
                return func(store, *args, **kwargs)

        return wrapper

    return decorator


@contextmanager
def step(name: str) -> Iterator[None]:
    """Label a job step so that its name appears in the log and traceback on failure."""
    try:
        yield
    except Exception as error:
        error.add_note(f"{_STEP_NOTE_PREFIX}'{name}'")
        raise


def write_log(store: Store, action: str, level: str, message: str) -> None:
    """Append one entry to ``app_logs`` with a UTC timestamp."""
    now = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
    entry = {
        "log_id": str(time.time_ns()),
        "ts": now.isoformat(),
        "action": action,
        "level": level,
        "message": message,
    }
    values = alias_columns({name: F.lit(value) for name, value in entry.items()})
    # Selecting from an inline table folds the literals into the plan and avoids code generation.
    store.append(APP_LOGS, store.spark.sql("VALUES (0)").select(*values))


def was_logged(store: Store, action: str, message: str) -> bool:
    """Return whether ``app_logs`` contains an entry with this action and message."""
    is_match = (F.col("action") == action) & (F.col("message") == message)
    return not store.read(APP_LOGS).filter(is_match).isEmpty()


def summarize_job_health(store: Store) -> DataFrame:
    """Summarize the log by job and company.

    Returns the entry count (``lines``), the last success, the last error and the number of errors
    since the last success. An entry is attributed to every company whose ticker appears as a token
    in its message, or to a null ``company_id`` if there is none. Web access entries and entries
    without a timestamp are excluded.
    """
    logs = store.read(APP_LOGS).filter(
        F.col("ts").isNotNull() & (F.col("action") != "web")
    )
    tokens = logs.select(
        "log_id",
        F.explode(F.array_distinct(find_all("message", r"[^\s,;]+"))).alias("ticker"),
    )
    tickers = store.read(COMPANY).select("ticker", "company_id")
    mentions = materialize(
        salted_join(tokens, tickers, ["ticker"], "inner").drop("ticker")
    )
    company_logs = logs.join(mentions, "log_id", "left")

    keys = ["action", "company_id"]
    is_error = F.col("level") == "ERROR"
    summary = materialize(
        company_logs.groupBy(*keys).agg(
            F.count("*").alias("lines"),
            F.max(F.when(F.col("level") == "INFO", F.col("ts"))).alias("last_success"),
        )
    )
    is_open = F.col("last_success").isNull() | (F.col("ts") > F.col("last_success"))
    errors = (
        salted_join(company_logs.filter(is_error), summary, keys, match_nulls=True)
        .groupBy(*keys)
        .agg(
            F.max(F.struct("ts", "log_id", "message")).alias("last"),
            F.count_if(is_open).alias("open_errors"),
        )
    )
    return join_null_safe(summary, errors, keys, "left").select(
        *summary.columns,
        F.col("last.ts").alias("last_error"),
        F.col("last.message").alias("last_error_message"),
        F.zeroifnull("open_errors").alias("open_errors"),
    )
