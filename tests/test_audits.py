import math
from datetime import date

import pytest

from cabstand.audits.charges import match_refunds
from cabstand.audits.copies import deduplicate, get_earliest_records
from cabstand.audits.stability import compute_distribution_shift, compute_restatements
from cabstand.audits.validation import store_validated
from cabstand.audits.verification import verify_files
from cabstand.schema import PICKUP
from tests.support import NAN, executed_plan, make_trip, make_trips_df, collect_tuples


def test_quarantined_rows_are_unchanged_and_rerun_overwrites_both_outputs(warehouse):
    invalid_trip = make_trip("2021-01-15 12:00:00.5", total=NAN, vendorid=None)
    source_df = make_trips_df(
        warehouse.spark,
        [
            make_trip(total=-5.0),
            invalid_trip,
            make_trip(seconds=None, extra=None),
            make_trip(extra=None),
        ],
    )
    store_validated(
        warehouse,
        make_trips_df(
            warehouse.spark,
            [make_trip("2021-02-01"), make_trip("2021-02-01", extra=NAN)],
        ),
    )
    for _ in range(2):
        verdict_counts = sorted(collect_tuples(store_validated(warehouse, source_df)))
        assert verdict_counts == [
            (202101, name, 1)
            for name in ("accepted", "bad_time", "missing_required", "non_finite")
        ]

    quarantined = (
        warehouse.read("quarantined_trips")
        .filter("verdict = 'non_finite' AND source_month = 202101")
        .first()
    )
    assert (
        math.isnan(quarantined.total_amount)
        and quarantined.vendorid is None
        and quarantined[PICKUP] == invalid_trip[PICKUP]
    )
    assert (
        warehouse.trips.read().count(),
        warehouse.read("quarantined_trips").count(),
    ) == (2, 4)


def test_column_missing_from_source_schema_is_validated_as_null(warehouse):
    source_df = make_trips_df(warehouse.spark, [make_trip()])
    assert collect_tuples(
        store_validated(warehouse, source_df.drop("airport_fee"))
    ) == [(202101, "accepted", 1)]
    assert collect_tuples(store_validated(warehouse, source_df.drop("extra"))) == [
        (202101, "missing_required", 1)
    ]


def test_refund_cancels_one_trip_with_matching_key_and_amount(spark):
    totals = [10.0, 10.0, 10.0, -10.0, -10.0, 4.0, -4.0, -4.0, -7.0, 0.0]
    trips = [
        *(make_trip(total=total) for total in totals),
        make_trip(total=7.0, route=(9, 9)),
        make_trip("2021-02-01"),
    ]
    matched_df = match_refunds(make_trips_df(spark, trips))
    assert sorted(collect_tuples(matched_df)) == [
        (date(2021, 1, 1), 11, 5, 3, 2, 24.0, 3),
        (date(2021, 2, 1), 1, 0, 0, 0, 0.0, 1),
    ]
    assert "LeftSemi, BuildRight" in executed_plan(matched_df)


def test_deduplicate_removes_all_exact_duplicates_and_keeps_distinct_rows(warehouse):
    duplicate = make_trip(total=NAN, vendorid=None)
    distinct = [
        make_trip(),
        make_trip("2021-01-15 12:00:00.5"),
        make_trip(total=-10.0),
        make_trip(store_and_fwd_flag="n"),
    ]
    trips_df = make_trips_df(
        warehouse.spark,
        [duplicate] * 3 + [duplicate | {"source_month": 202102}] * 2 + distinct,
    )
    assert sorted(collect_tuples(deduplicate(warehouse, trips_df))) == [
        (202101, 7, 5, 0, 2),
        (202102, 2, 0, 2, 0),
    ]
    assert [
        row.copies
        for row in get_earliest_records(warehouse.read("deduplicated_trips")).collect()
    ] == [1] * 5
    assert (
        executed_plan(get_earliest_records(trips_df)).count("Exchange hashpartitioning")
        == 1
    )


@pytest.mark.parametrize(
    ("delivered", "stored", "finding"),
    [
        (
            [make_trip(), make_trip(total=5.0)],
            [make_trip(total=5.0), make_trip()],
            "ok",
        ),
        ([make_trip(store_and_fwd_flag="n")], [make_trip()], "differs"),
        ([make_trip()] * 2, [make_trip(route=(2, 1))] * 2, "differs"),
        (
            [make_trip(airport_fee=None)],
            [make_trip(congestion_surcharge=None)],
            "differs",
        ),
        ([make_trip()], [], "not_loaded"),
        ([], [make_trip()], "no_file"),
    ],
)
def test_verification_detects_changes_that_preserve_row_counts_and_revenue(
    spark, delivered, stored, finding
):
    (row,) = verify_files(
        make_trips_df(spark, delivered), make_trips_df(spark, stored)
    ).collect()
    assert (row.file_rows, row.stored_rows, row.finding) == (
        len(delivered),
        len(stored),
        finding,
    )


def test_month_is_restated_by_early_and_late_arriving_rows(spark):
    trips = [
        make_trip(source_month=202012),
        make_trip(),
        make_trip(),
        make_trip(source_month=202103, total=-10.0),
    ]
    assert sorted(
        collect_tuples(compute_restatements(make_trips_df(spark, trips)))
    ) == [
        (date(2021, 1, 1), 202012, 1, 1, 10.0, 0.25),
        (date(2021, 1, 1), 202101, 2, 3, 30.0, 0.75),
        (date(2021, 1, 1), 202103, 1, 4, 20.0, 1.0),
    ]


def test_distribution_shift_is_relative_to_previous_source_file(spark):
    codes = {202101: [1, 2], 202102: [1, 1, 2, 2], 202105: [1, 1, 1, None], 202106: [2]}
    trips = [
        make_trip(source_month=month, payment_type=code)
        for month in codes
        for code in codes[month]
    ]
    shifts_df = compute_distribution_shift(
        make_trips_df(spark, trips), ["payment_method"]
    ).drop("dimension")
    assert sorted(collect_tuples(shifts_df)) == [
        (202101, 2, None),
        (202102, 2, 0.0),
        (202105, 2, 0.5),
        (202106, 1, 1.0),
    ]
