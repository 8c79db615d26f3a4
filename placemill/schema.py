"""Place record columns and input table schemas."""

COORDINATE = "decimal(21,15)"

# Place record columns and their types, in the order used in supplier files.
PLACE_TYPES = {
    "id": "string",
    "parent_id": "string",
    "brand": "string",
    "brand_id": "string",
    "top_category": "string",
    "sub_category": "string",
    "category_tags": "string",
    "postal_code": "int",
    "location_name": "string",
    "latitude": COORDINATE,
    "longitude": COORDINATE,
    "country_code": "string",
    "city": "string",
    "region": "string",
    "operation_hours": "string",
    "geometry_type": "string",
    "polygon_wkt": "string",
}
PLACE_COLUMNS = tuple(PLACE_TYPES)
DETAIL_COLUMNS = tuple(name for name in PLACE_COLUMNS if name != "id")
TEXT_COLUMNS = tuple(name for name in PLACE_COLUMNS if PLACE_TYPES[name] == "string")

# Maximum lengths of the text columns, in code points. polygon_wkt has no limit.
TEXT_WIDTHS = {
    "id": 64,
    "parent_id": 64,
    "brand": 1000,
    "brand_id": 64,
    "top_category": 1000,
    "sub_category": 1000,
    "category_tags": 1000,
    "location_name": 1000,
    "country_code": 5,
    "city": 200,
    "region": 5,
    "operation_hours": 1000,
    "geometry_type": 64,
}

# A record is complete when none of these is null.
REQUIRED_COLUMNS = (
    "country_code",
    "region",
    "city",
    "latitude",
    "longitude",
    "top_category",
    "location_name",
    "postal_code",
)

PLACE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in PLACE_TYPES.items())

TABLE_SCHEMAS = {
    "poi_stage": f"row_id bigint, {PLACE_SCHEMA}",
    "poi_file_lines": "line_id bigint, file_name string, line_text string",
    "poi_changes": (
        "change_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, "
        f"is_delete boolean, {PLACE_SCHEMA}"
    ),
    "search_requests": (
        "request_id bigint, caller_id bigint, requested_at timestamp_ntz, "
        "received_at timestamp_ntz, criteria string"
    ),
    "point_probes": (
        f"probe_id bigint, caller_id bigint, asked_at timestamp_ntz, latitude {COORDINATE}, "
        f"longitude {COORDINATE}, radius_m double, top_category string"
    ),
    "polygon_probes": "area_id bigint, polygon_wkt string",
    "audit_log": (
        "log_id bigint, log_type int, log_event_desc string, data_id string, "
        "logged_at timestamp_ntz"
    ),
    "match_labels": "label_id bigint, row_id_a bigint, row_id_b bigint, same_place int",
}
