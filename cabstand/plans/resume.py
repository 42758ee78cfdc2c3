"""Resume an interrupted or partially failed catch-up load from the run log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from cabstand.plans.attempts import RetryPolicy, load_months_with_retries, month_history
from cabstand.plans.loads import replace_files
from cabstand.sources.monthly_files import Source, list_latest_files
from cabstand.warehouse.catalog import Warehouse


@dataclass(frozen=True)
class MonthOutcome:
    """A month's result from `resume`: 'kept' (skipped), 'redone' (reloaded), 'loaded' (first load) or 'failed'."""

    month: int
    earlier_attempts: int
    action: str


def resume(
    warehouse: Warehouse,
    source: Source,
    months: Sequence[int] | None = None,
    retries: RetryPolicy = RetryPolicy(),
) -> list[MonthOutcome]:
    """Load each of `months` (default: all in `source`) unless its latest attempt succeeded.

    Each file is loaded in full and replaces only the rows of its own source month. Completed months are not
    read. New attempts are logged, so resuming again is a no-op once every month has succeeded.
    """
    history = month_history(warehouse)
    if months is None:
        months = sorted(
            {file.month for file in list_latest_files(warehouse.spark, source)}
        )
    pending_months = [
        month
        for month in months
        if month not in history or history[month].run_state != "success"
    ]
    errors = load_months_with_retries(
        warehouse,
        source,
        pending_months,
        partial(replace_files, warehouse),
        retries,
        "manual",
    )

    def get_action(month: int) -> str:
        if month not in pending_months:
            return "kept"
        if month in errors:
            return "failed"
        return "redone" if month in history else "loaded"

    return [
        MonthOutcome(
            month, history[month].attempts if month in history else 0, get_action(month)
        )
        for month in months
    ]
