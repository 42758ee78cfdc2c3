"""Trip analytics by zone and borough. Where only totals are needed, trips are aggregated before the lookup join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions.amounts import exact_mean, exact_sum, to_hundredths
from cabstand.functions.times import month_start
from cabstand.operators.joins import broadcast_if_small, with_zone_columns
from cabstand.reports.facts import additive_sums, measures, to_facts
from cabstand.schema import DROPOFF, PICKUP, ROUTE
from cabstand.warehouse.catalog import BY_PICKUP_MONTH, TRIP_ORDER, Warehouse
from cabstand.warehouse.staging import stage_trips
from cabstand.warehouse.table import StoredTable


def with_zone_names(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup and dropoff borough and zone names to each trip."""
    zones = broadcast_if_small(zones)
    trips = with_zone_columns(
        trips, zones, "pulocationid", pickup_borough="borough", pickup_zone="zone_name"
    )
    return with_zone_columns(
        trips,
        zones,
        "dolocationid",
        dropoff_borough="borough",
        dropoff_zone="zone_name",
    )


def store_with_zone_names(
    warehouse: Warehouse, trips: DataFrame, zones: DataFrame
) -> StoredTable:
    """Overwrite `trips_with_zones`, a denormalized table partitioned by pickup month for consumers that cannot join."""
    enriched_trips = with_zone_names(warehouse.as_stored(trips), zones)
    table = warehouse.table_for(
        "trips_with_zones", enriched_trips, BY_PICKUP_MONTH, TRIP_ORDER
    )
    with table.change() as change:
        change.drop(table.partitions())
        stage_trips(change, enriched_trips)
    return table


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate yearly trips and fares per borough pair, with each pair's share of its pickup borough's trips."""
    routes = (
        to_facts(trips)
        .groupBy(F.year("trip_date").alias("pickup_year"), *ROUTE)
        .agg(*additive_sums())
    )
    routes = with_zone_columns(routes, zones, "pulocationid", pickup_borough="borough")
    routes = with_zone_columns(routes, zones, "dolocationid", dropoff_borough="borough")
    origin_window = Window.partitionBy("pickup_year", "pickup_borough")
    return (
        routes.groupBy("pickup_year", "pickup_borough", "dropoff_borough")
        .agg(*measures("trip_count", "total_revenue", "avg_fare"))
        .withColumn(
            "origin_share",
            F.col("trip_count") / F.sum("trip_count").over(origin_window),
        )
    )


def top_destinations(trips: DataFrame, zones: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` busiest routes per pickup zone, with zone names and their share of the zone's trips."""
    origin_window = Window.partitionBy("pulocationid")
    routes = (
        trips.groupBy(*ROUTE)
        .agg(F.count("*").alias("trip_count"))
        .withColumn(
            "origin_share",
            F.col("trip_count") / F.sum("trip_count").over(origin_window),
        )
        .withColumn(
            "place",
            F.row_number().over(
                origin_window.orderBy(F.desc("trip_count"), "dolocationid")
            ),
        )
        .filter(F.col("place") <= top_n)
    )
    routes = with_zone_columns(routes, zones, "pulocationid", pickup_zone="zone_name")
    routes = with_zone_columns(routes, zones, "dolocationid", dropoff_zone="zone_name")
    name_columns = ("pickup_zone", "dropoff_zone")
    return routes.select(
        "pulocationid",
        "place",
        "dolocationid",
        *name_columns,
        "trip_count",
        "origin_share",
    )


def revenue_ranking(trips: DataFrame) -> DataFrame:
    """Rank all pickup zones by revenue and by trip count, with the cumulative share of total revenue."""
    by_revenue = Window.orderBy(F.desc("cents"), "pulocationid")
    all_zones = by_revenue.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        trips.groupBy("pulocationid")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum(to_hundredths("total_amount")).alias("cents"),
        )
        .select(
            "pulocationid",
            "trip_count",
            F.expr("cents / 100 AS total_revenue"),
            F.row_number().over(by_revenue).alias("revenue_place"),
            F.row_number()
            .over(Window.orderBy(F.desc("trip_count"), "pulocationid"))
            .alias("volume_place"),
            F.try_divide(
                F.sum("cents").over(by_revenue), F.sum("cents").over(all_zones)
            ).alias("cumulative_share"),
        )
    )


def airport_summary(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate monthly trips, averages and airport fees by airport `direction`: 'from', 'to', 'between' or 'none'."""
    airports = broadcast_if_small(
        zones.filter("service_zone = 'Airport'").select("locationid", "service_zone")
    )
    trips = with_zone_columns(trips, airports, "pulocationid", origin="service_zone")
    trips = with_zone_columns(
        trips, airports, "dolocationid", destination="service_zone"
    )
    direction_sql = "if(origin != '', if(destination != '', 'between', 'from'), if(destination != '', 'to', 'none'))"
    return trips.groupBy(
        month_start().alias("month"), F.expr(f"{direction_sql} AS direction")
    ).agg(
        F.count("*").alias("trip_count"),
        exact_mean("total_amount").alias("avg_fare"),
        exact_mean("trip_distance").alias("avg_distance"),
        exact_sum("coalesce(airport_fee, 0)").alias("airport_fees"),
    )


def net_flow(trips: DataFrame) -> DataFrame:
    """Compute arrivals minus pickups per zone and hour of day, with a running total from midnight."""
    endpoints_sql = (
        f"inline(array(struct(pulocationid AS locationid, hour({PICKUP}) AS hour_of_day, false AS arrives), "
        f"struct(dolocationid AS locationid, hour({DROPOFF}) AS hour_of_day, true AS arrives)))"
    )
    return (
        trips.filter(F.col(DROPOFF).isNotNull())
        .selectExpr(endpoints_sql)
        .groupBy("locationid", "hour_of_day")
        .agg(
            F.expr("count_if(NOT arrives) AS pickups"),
            F.expr("count_if(arrives) AS arrivals"),
        )
        .withColumn("net_flow", F.expr("arrivals - pickups"))
        .withColumn(
            "running_net",
            F.sum("net_flow").over(
                Window.partitionBy("locationid").orderBy("hour_of_day")
            ),
        )
    )
