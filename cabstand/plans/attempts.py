"""Monthly loads with retries, per-month failure isolation and a persistent run log."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import count, groupby

from pyspark.sql import Row
from pyspark.sql import functions as F

from cabstand.functions.times import month_key
from cabstand.session import create_local_df
from cabstand.sources.monthly_files import (
    MonthlyFile,
    Source,
    list_latest_files,
    file_name,
    readable_months,
)
from cabstand.warehouse.catalog import Warehouse
from cabstand.warehouse.table import StoredTable

log = logging.getLogger(__name__)

RUN_LOG_COLUMNS = (
    "attempt_id bigint, data_interval_start timestamp_ntz, run_type string, try_number int, "
    "started_at timestamp_ntz, ended_at timestamp_ntz, run_state string"
)
_STORED_COLUMNS = f"{RUN_LOG_COLUMNS}, error string"

# Batch size for readable files. It bounds the work lost if a run is interrupted.
MONTHS_PER_BATCH = 12


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed month, and the delay in seconds before each retry."""

    times: int = 0
    pause: float = 0


def run_log(warehouse: Warehouse) -> StoredTable:
    """The attempts to load monthly files. An attempt is about the month in which its interval starts."""
    return warehouse.table_for("load_runs", _STORED_COLUMNS)


def month_history(warehouse: Warehouse) -> dict[int, Row]:
    """Return each attempted month's number of `attempts` and its latest `run_state` by start time."""
    log_table = run_log(warehouse)
    log_table.recover()
    attempts_by_month = log_table.read().groupBy(
        month_key("data_interval_start").alias("month")
    )
    latest_state = F.expr(
        "max_by(run_state, struct(started_at, attempt_id)) AS run_state"
    )
    return {
        row.month: row
        for row in attempts_by_month.agg(
            F.count("*").alias("attempts"), latest_state
        ).collect()
    }


class AttemptRecorder:
    """Assigns IDs to completed attempts and buffers them until `flush` appends them to the run log."""

    def __init__(self, warehouse: Warehouse, run_type: str):
        self._log = run_log(warehouse)
        self._run_type = run_type
        self._unwritten = []
        self._log.recover()
        latest_df = self._log.read().selectExpr("max(attempt_id)", "max(started_at)")
        last_id, last_start = (
            latest_df.first() if self._log.partitions() else (None, None)
        )
        self._ids = count((last_id or 0) + 1)
        self._last_start = last_start or datetime.min

    def add(
        self,
        months: Iterable[int],
        started_at: datetime,
        try_number: int = 1,
        error: Exception | None = None,
    ) -> None:
        """Buffer a just-completed attempt for each of `months`, marked successful unless `error` is given."""
        # New attempts must sort last even with clock skew between machines.
        started_at = self._last_start = max(started_at, self._last_start)
        outcome = (
            ("failed", f"{type(error).__name__}: {error}".partition("\n")[0])
            if error
            else ("success", None)
        )
        details = (
            self._run_type,
            try_number,
            started_at,
            max(started_at, datetime.now()),
            *outcome,
        )
        self._unwritten += [
            (next(self._ids), datetime(month // 100, month % 100, 1), *details)
            for month in months
        ]

    def flush(self) -> None:
        if rows := self._unwritten:
            self._unwritten = []
            self._log.append(
                create_local_df(self._log.spark, rows, _STORED_COLUMNS).coalesce(1)
            )


def record_success(
    warehouse: Warehouse, months: Iterable[int], started_at: datetime
) -> None:
    """Record a just-completed successful load of `months` in the run log."""
    recorder = AttemptRecorder(warehouse, "manual")
    recorder.add(months, started_at)
    recorder.flush()


def load_months_with_retries(
    warehouse: Warehouse,
    source: Source,
    months: Sequence[int],
    load_fn: Callable[[list[MonthlyFile]], object],
    retries: RetryPolicy,
    run_type: str,
) -> dict[int, Exception]:
    """Call `load_fn` on the files for `months` in order, log every attempt, and return the errors by failed month.

    Consecutive months whose files appear readable are loaded in batches. A failed batch changes nothing and falls
    back to loading each month individually. Successes are flushed to the run log immediately; failures are flushed
    before the next retry delay, with the next success, or on exit.
    """

    def try_load_batch(batch: Sequence[int]) -> bool:
        started_at = datetime.now()
        try:
            load_fn([file for file in files if file.month in batch])
        except Exception:
            log.warning(
                "The months %s could not be loaded together, so each is tried alone.",
                batch,
            )
            return False
        recorder.add(batch, started_at)
        recorder.flush()
        return True

    def load_single_month(month: int, try_number: int = 1) -> Exception | None:
        started_at, error = datetime.now(), None
        try:
            if not (month_files := list_latest_files(warehouse.spark, source, [month])):
                raise FileNotFoundError(f"{source} has no {file_name(month)}.")
            load_fn(month_files)
        except Exception as exc:
            error = exc
        recorder.add([month], started_at, try_number, error)
        if error is None or retries.pause:
            recorder.flush()
        if error is None or try_number > retries.times:
            return error
        time.sleep(retries.pause)
        return load_single_month(month, try_number + 1)

    files = list_latest_files(warehouse.spark, source, months)
    recorder = AttemptRecorder(warehouse, run_type)
    readable = readable_months(warehouse.spark, files)
    errors = {}
    try:
        for is_readable, group in groupby(months, readable.__contains__):
            group_months = list(group)
            for batch in (
                group_months[i : i + MONTHS_PER_BATCH]
                for i in range(0, len(group_months), MONTHS_PER_BATCH)
            ):
                if not (is_readable and len(batch) > 1 and try_load_batch(batch)):
                    errors |= {
                        month: error
                        for month in batch
                        if (error := load_single_month(month))
                    }
    finally:
        recorder.flush()
    return errors
