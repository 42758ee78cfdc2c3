"""Streaming trip ingestion: plain append, deduplication, latest-revision replacement and late-row routing."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstand.functions.times import month_key
from cabstand.operators.copies import count_frequent_duplicates
from cabstand.operators.joins import broadcast_if_small
from cabstand.operators.spreading import POSITION, rows_per_task
from cabstand.schema import EPOCH, PICKUP, TRIP_COLUMNS, TRIP_FIELDS, ddl
from cabstand.scratch import temporarily_materialized
from cabstand.session import run_jobs_concurrently, create_local_df
from cabstand.sources.monthly_files import (
    collect_batch_files,
    read_files,
    stream_file_paths,
)
from cabstand.streaming.sinks import start_stream
from cabstand.warehouse.catalog import BY_PICKUP_MONTH, TRIP_ORDER, Warehouse
from cabstand.warehouse.staging import stage_trips, with_pickup_month


def _append_once(warehouse: Warehouse, trips: DataFrame, name: str) -> None:
    if not warehouse.trips.has_change(name):
        with warehouse.trips.change(name) as change:
            stage_trips(change, trips)


def ingest(
    warehouse: Warehouse, file_stream: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Conform every row of a stream of monthly files and append it to the trip table."""
    return start_stream(
        warehouse,
        "ingest",
        warehouse.as_stored(file_stream),
        partial(_append_once, warehouse),
        interval,
    )


def start_deduplication_stream(
    warehouse: Warehouse, trips: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate a stream into `unique_trips`, regardless of how far apart duplicates arrive.

    Streaming state would have to hold every trip ever seen, so each batch is checked against the table instead.
    Duplicates share a pickup time, so only the batch's pickup month partitions are read, and only existing rows whose
    hash matches an incoming row are compared in full. Rows are stored raw, since conforming can make distinct rows equal.

    Rows are hash-partitioned into tasks of bounded size for comparison. Only heavily duplicated rows are pre-aggregated.
    """
    table = warehouse.table_for(
        "unique_trips",
        f"{ddl(TRIP_FIELDS)}, pickup_month int",
        BY_PICKUP_MONTH,
        TRIP_ORDER,
    )
    table.recover()

    def append_new_rows(batch: DataFrame, name: str) -> None:
        existing = table.read_partitions(
            table.partitions_of(batch) if table.partitions() else []
        )
        fingerprint = F.xxhash64(*TRIP_COLUMNS).alias("fingerprint")
        incoming = count_frequent_duplicates(batch).select(*batch.columns, fingerprint)
        with temporarily_materialized(incoming.select("fingerprint")) as batch_hashes:
            # Allow for one existing duplicate per incoming row.
            estimated_rows = 2 * batch_hashes.count()
            matches = existing.select("*", fingerprint).join(
                broadcast_if_small(batch_hashes), "fingerprint", "left_semi"
            )
            new_rows = (
                incoming.withColumn("seen", F.lit(False))
                .unionByName(matches.withColumn("seen", F.lit(True)))
                .repartition(
                    estimated_rows // rows_per_task(batch.sparkSession, estimated_rows)
                    + 1,
                    "fingerprint",
                )
                .groupBy(*incoming.columns)
                .agg(F.bool_or("seen").alias("seen"))
                .filter("NOT seen")
            )
            table.append(new_rows, once=name)

    trips_with_month = trips.select(
        *TRIP_COLUMNS, month_key(f"coalesce({PICKUP}, {EPOCH})").alias("pickup_month")
    )
    return start_stream(
        warehouse, "first_copies", trips_with_month, append_new_rows, interval
    )


def watch_folder(
    warehouse: Warehouse, source: str, interval: str | None = None
) -> StreamingQuery:
    """Keep the latest revision of each month in the trip table as files arrive in `source`, in any order.

    The stream contains only file paths. Each file is read with its own schema, so the directory may start empty and
    may mix schemas. A month delivered as a directory of part files must be added atomically, by a rename.
    """
    spark = warehouse.spark
    schema = "source_month int, revision int"
    revision_log = warehouse.table_for("applied_revisions", schema)
    revision_log.recover()

    def replace_outdated_months(batch: DataFrame, name: str) -> None:
        files = collect_batch_files(batch)
        applied = dict(
            revision_log.read().groupBy("source_month").max("revision").collect()
        )
        if new_revisions := {
            file.month: file.revision
            for file in files
            if file.revision > applied.get(file.month, -1)
        }:
            latest_files = [
                file for file in files if file.revision == new_revisions.get(file.month)
            ]
            with warehouse.trips.change() as change:
                change.drop_files(new_revisions)
                stage_trips(
                    change,
                    with_pickup_month(
                        read_files(
                            spark, latest_files, warehouse.trip_fields(), [POSITION]
                        )
                    ),
                )
            # Record revisions after the data commit: if the job stops in between, the retry replaces the same months.
            revision_log.append(
                create_local_df(spark, new_revisions.items(), schema).coalesce(1),
                once=name,
            )

    return start_stream(
        warehouse,
        "arrivals",
        stream_file_paths(spark, source),
        replace_outdated_months,
        interval,
    )


class LateRowMonitor:
    """Closes each reporting day after a `grace` period in event time and routes late rows to a separate table.

    A watermark would track the maximum pickup time, so one bad timestamp could advance it by years, and it
    would drop late rows. Here the cutoff only advances on pickups that fall within their file's month.
    """

    _CUTOFF_COLUMNS = "source_month int, cutoff date, last_day date"

    def __init__(self, warehouse: Warehouse, grace: timedelta = timedelta(days=7)):
        self.warehouse, self.grace = warehouse, grace
        self.accepted = warehouse.trips
        schema_template = warehouse.trips.read().withColumn("verdict", F.lit(""))
        self.diverted = warehouse.table_for(
            "diverted_trips", schema_template, sort_by=["source_month"]
        )
        self.cutoffs = warehouse.table_for("file_cutoffs", self._CUTOFF_COLUMNS)

    def start(
        self, file_stream: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start routing rows. Files must arrive complete and in ascending `source_month` order, any number per batch."""
        return start_stream(
            self.warehouse, "late_rows", file_stream, self._route, interval
        )

    def summary(self) -> DataFrame:
        """Return each file's cutoff and its counts of stored accepted, late and undated rows."""
        accepted_rows = self.accepted.read().selectExpr(
            "source_month", "'accepted' AS verdict"
        )
        counts = (
            accepted_rows.union(self.diverted.read().select(*accepted_rows.columns))
            .groupBy("source_month")
            .agg(
                *(
                    F.expr(f"count_if(verdict = '{name}') AS {name}_rows")
                    for name in ("accepted", "late", "undated")
                )
            )
        )
        return self.cutoffs.read().drop("last_day").join(counts, "source_month")

    def _route(self, batch: DataFrame, name: str) -> None:
        cutoffs = self._cutoffs_for(batch)
        status_expr = f"CASE WHEN {PICKUP} IS NULL THEN 'undated' WHEN date({PICKUP}) < cutoff THEN 'late' END AS verdict"
        classified = self.warehouse.as_stored(
            batch.join(broadcast_if_small(cutoffs), "source_month"), keep=[status_expr]
        )
        run_jobs_concurrently(
            self.warehouse.spark,
            lambda: _append_once(
                self.warehouse, classified.filter("verdict IS NULL"), name
            ),
            lambda: self.diverted.append(
                classified.filter("verdict IS NOT NULL").hint("rebalance"), once=name
            ),
        )
        self.cutoffs.append(cutoffs.coalesce(1), once=name)

    def _cutoffs_for(self, batch: DataFrame) -> DataFrame:
        """Compute one cutoff row per file in the batch from all earlier months, in this batch or previous ones."""
        last_day = F.max(
            F.when(month_key() == F.col("source_month"), F.to_date(PICKUP))
        )
        batch_last_days = dict(batch.groupBy("source_month").agg(last_day).collect())
        last_days = (
            dict(self.cutoffs.read().select("source_month", "last_day").collect())
            | batch_last_days
        )
        rows = []
        for month, day in batch_last_days.items():
            candidates = [
                other_day - self.grace
                for other, other_day in last_days.items()
                if other < month and other_day
            ]
            rows.append((month, max(candidates, default=None), day))
        return create_local_df(self.warehouse.spark, rows, self._CUTOFF_COLUMNS)
