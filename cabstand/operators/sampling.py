"""Stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.operators.joins import broadcast_if_small
from cabstand.scratch import Workspace, materialize

# The acceptance and rejection thresholds each fail with probability less than exp(-_LOG_ODDS).
_LOG_ODDS = 40


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    downsample_factor: int,
    row_id: Column,
    seed: int,
) -> DataFrame:
    """Uniformly sample exactly ceil(n / `downsample_factor`) of each stratum's n rows and add their `weight`.

    `row_id` must be unique, even for duplicate rows, and stable across task retries. Strata must not be null.
    Each row gets a random sort key (`ticket`), and the rows with the lowest keys are selected. Following Meng,
    "Scalable Simple Random Sampling and Stratified Sampling" (2013), rows far below or above the expected
    cutoff are accepted or rejected map-side, so only about sqrt(sample size) rows are sorted.
    """
    if downsample_factor < 1:
        raise ValueError(f"Cannot draw one row in {downsample_factor}.")
    with Workspace(df.sparkSession) as workspace:
        return materialize(
            _sample_strata(
                df,
                strata,
                downsample_factor,
                F.xxhash64(F.lit(seed), row_id),
                workspace,
            )
        )


def _sample_strata(
    df: DataFrame,
    strata: Sequence[str],
    downsample_factor: int,
    random_bits: Column,
    workspace: Workspace,
) -> DataFrame:
    thresholds_df = workspace.store(
        df.groupBy(*strata)
        .agg(F.count("*").alias("size"))
        .selectExpr(
            "*", f"(size + {downsample_factor - 1}) div {downsample_factor} AS quota"
        )
        .selectExpr("*", "quota / size AS rate", f"{_LOG_ODDS} / size AS slack")
        .selectExpr(
            *strata,
            "size",
            "quota",
            "rate + slack * 2 / 3 - sqrt(slack * slack * 4 / 9 + 2 * slack * rate) AS sure_below",
            "rate + slack + sqrt(slack * slack + 2 * slack * rate) AS hopeless_above",
        )
    )
    random_key = F.shiftrightunsigned(random_bits, 11) / 2.0**53
    candidates_df = workspace.store(
        df.withColumn("ticket", random_key)
        .join(broadcast_if_small(thresholds_df), list(strata))
        .filter("ticket <= hopeless_above")
        .selectExpr(
            *df.columns,
            "size / quota AS weight",
            "ticket",
            "ticket < sure_below AS sure",
        )
    )
    candidate_counts_df = candidates_df.groupBy(*strata).agg(
        F.count_if("sure").alias("taken"), F.count("*").alias("offered")
    )
    quotas_df = thresholds_df.join(candidate_counts_df, list(strata), "left")
    if not quotas_df.filter("(quota BETWEEN taken AND offered) IS NOT TRUE").isEmpty():
        raise ValueError("The identity does not tell the rows of every stratum apart.")
    selected_borderline_df = (
        candidates_df.filter("NOT sure")
        .withColumn(
            "place", F.row_number().over(Window.partitionBy(*strata).orderBy("ticket"))
        )
        .join(quotas_df, list(strata))
        .filter("place <= quota - taken")
    )
    output_cols = [*df.columns, "weight"]
    return (
        candidates_df.filter("sure")
        .select(*output_cols)
        .union(selected_borderline_df.select(*output_cols))
    )
