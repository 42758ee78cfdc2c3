"""Registries of named analyses and models that run on the warehouse's trip and zone tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from cabstand.analytics import outliers, places, timing, trends
from cabstand.audits import charges, stability
from cabstand.functions.times import REPORT_PERIOD, Period
from cabstand.graph import catchments, communities, flow_rank, paths
from cabstand.models import anomalies, demand, durations, fares, profiles, tips
from cabstand.models.features import filter_revenue_trips
from cabstand.operators.joins import deduplicate_zones
from cabstand.reports import rollups
from cabstand.reports.facts import to_facts
from cabstand.schema import with_null_dropoffs
from cabstand.scratch import materialize
from cabstand.sketches import summaries
from cabstand.warehouse.catalog import Warehouse


@dataclass(frozen=True)
class Study:
    """Analysis and model inputs: a period's trips, with unknown dropoffs as null, and zones deduplicated by ID."""

    trips: DataFrame
    zones: DataFrame
    period: Period

    @classmethod
    def of(cls, warehouse: Warehouse, period: Period = REPORT_PERIOD) -> Study:
        # Both tables use 0 as the sentinel for a missing ID, so it must not match in joins.
        zones = materialize(
            deduplicate_zones(warehouse.zones.read().filter("locationid != 0"))
        )
        return cls(with_null_dropoffs(warehouse.scan_trips(period)), zones, period)

    def zone_days(self) -> DataFrame:
        return demand.zone_days(
            self.trips, self.period.last_day + timedelta(days=1), self.period
        )


# Each analysis produces the same table as the built-in job of the same name, which reads a directory of input tables.
ANALYSES: dict[str, Callable[[Study], DataFrame]] = {
    "dashboard_filter_cube": lambda study: rollups.filter_cube(
        to_facts(study.trips), study.zones
    ),
    "hourly_fare_weighted": lambda study: rollups.hourly_fare_weighted(
        to_facts(study.trips)
    ),
    "filter_impact_audit": lambda study: charges.summarize_filter_impact(study.trips),
    "fare_reconciliation": lambda study: charges.reconcile_fares(study.trips),
    "refund_matching": lambda study: charges.match_refunds(study.trips),
    "monthly_restatements": lambda study: stability.compute_restatements(study.trips),
    "borough_flows": lambda study: places.borough_flows(study.trips, study.zones),
    "top_destinations_per_zone": lambda study: places.top_destinations(
        study.trips, study.zones
    ),
    "zone_revenue_ranking": lambda study: places.revenue_ranking(study.trips),
    "airport_trip_summary": lambda study: places.airport_summary(
        study.trips, study.zones
    ),
    "zone_net_flow": lambda study: places.net_flow(study.trips),
    "borough_daily_series": lambda study: trends.borough_daily_series(
        study.trips, study.zones, study.period
    ),
    "zone_monthly_growth": lambda study: trends.zone_monthly_growth(
        study.trips, study.period
    ),
    "demand_anomaly_days": lambda study: trends.detect_demand_anomalies(
        study.trips, study.period
    ),
    "route_duration_percentiles": lambda study: timing.route_duration_percentiles(
        study.trips
    ),
    "peak_concurrent_trips": lambda study: timing.peak_concurrency(study.trips),
    "dropoff_to_next_pickup": lambda study: timing.waits_for_next_pickup(study.trips),
    "fare_outliers_by_route": lambda study: outliers.find_fare_outliers(study.trips),
    "approx_fare_quantiles": lambda study: summaries.fare_quantiles(study.trips),
    "approx_heavy_routes": lambda study: summaries.heavy_hitter_routes(study.trips),
    "zone_flow_rank": lambda study: flow_rank.compute_flow_rank(study.trips),
    "zone_fastest_paths": lambda study: paths.find_fastest_paths(
        paths.build_travel_time_edges(study.trips)
    ),
    "zone_catchments": lambda study: catchments.compute_catchments(
        study.trips, study.zones
    ),
    "zone_communities": lambda study: communities.detect_communities(
        study.trips, study.zones
    ),
}


@dataclass(frozen=True)
class Model:
    """Model entry points: `train` fits on a study and saves to a new directory, and `score` applies the saved model."""

    train: Callable[[Study, str], None]
    score: Callable[[Study, str], DataFrame]


MODELS = {
    "fares": Model(
        train=lambda study, path: fares.train(filter_revenue_trips(study.trips), path),
        score=lambda study, path: fares.predict(study.trips, path),
    ),
    "durations": Model(
        train=lambda study, path: durations.train(
            durations.filter_plausible_durations(study.trips), study.zones, path
        ),
        score=lambda study, path: durations.predict(study.trips, study.zones, path),
    ),
    "tips": Model(
        train=lambda study, path: tips.train(tips.card_trips(study.trips), path),
        score=lambda study, path: tips.predict(tips.card_trips(study.trips), path),
    ),
    "demand": Model(
        train=lambda study, path: demand.train(study.zone_days(), path),
        score=lambda study, path: demand.predict(study.zone_days(), path),
    ),
    "profiles": Model(
        train=lambda study, path: profiles.train(
            profiles.hourly_profiles(study.trips), path
        ),
        score=lambda study, path: profiles.predict(
            profiles.hourly_profiles(study.trips), path
        ),
    ),
    "anomalies": Model(
        train=lambda study, path: anomalies.train(study.trips, path),
        score=lambda study, path: anomalies.predict(study.trips, path),
    ),
}
