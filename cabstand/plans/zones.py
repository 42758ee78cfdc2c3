"""Full refresh of the zone table."""

from __future__ import annotations

from dataclasses import dataclass

from cabstand.schema import ZONE_FIELDS, conform
from cabstand.scratch import temporarily_materialized
from cabstand.sources.zone_lookup import read_lookup
from cabstand.warehouse.catalog import Warehouse


@dataclass(frozen=True)
class ZoneReport:
    """Counts of lookup rows that were loaded or rejected as malformed."""

    loaded: int
    rejected: int


def refresh_zones(warehouse: Warehouse, source: str) -> ZoneReport:
    """Overwrite the zone table with the lookup in the `source` directory. Existing rows are kept if the read fails."""
    with temporarily_materialized(read_lookup(warehouse.spark, source)) as lookup_df:
        warehouse.zones.replace_all(
            conform(lookup_df.filter("accepted"), ZONE_FIELDS).orderBy("locationid")
        )
        return ZoneReport(
            *lookup_df.selectExpr(
                "count_if(accepted)", "count_if(NOT accepted)"
            ).first()
        )
