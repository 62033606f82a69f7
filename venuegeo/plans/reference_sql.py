"""Plain SQL statements of what some jobs return, for checking them.

Each statement runs on DuckDB over the raw tables registered as views
under their table names.  Only jobs whose result plain SQL states exactly
have one; spatial joins, tessellation and fuzzy matching do not.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

# Job name -> file holding the SQL that states its result.
_FILES = {
    "licence_duplicate_lines": "duplicate_licence_lines.sql",
    "certificate_dedup": "certificate_copy_groups.sql",
    "occupancy_load_clean": "official_occupancy_load.sql",
    "certificate_use_filter": "alcohol_use_certificates.sql",
    "bar_name_dedup": "bar_name_representatives.sql",
    "bar_layer_load": "bar_mercator_layer.sql",
    "certificate_layer_load": "certificate_mercator_layer.sql",
    "bar_address_patch": "patched_bar_addresses.sql",
    "building_parts": "building_part_areas.sql",
    "nearest_bars_to_point": "nearest_bars_to_fixed_point.sql",
    "bar_neighbours": "differently_named_neighbours.sql",
    "query_location_parse": "valid_request_locations.sql",
    "coord_csv_scan": "valid_coordinate_requests.sql",
    "building_identical_merge": "identical_footprints.sql",
}


def reference_sql() -> dict[str, str]:
    """Job name to SQL text."""
    return {job: (_SQL_DIR / name).read_text() for job, name in _FILES.items()}
