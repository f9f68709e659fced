"""Explicit schemas, so that reads avoid schema inference."""

FEED_FEATURES_SCHEMA = """
    id string, net string, delivered_at timestamp_ntz,
    geometry struct<type: string, coordinates: array<double>>,
    properties struct<
        mag: double, place: string, time: bigint, updated: bigint, felt: bigint, cdi: double,
        status: string, sig: bigint, ids: string, nst: bigint, rms: double, gap: double,
        magType: string, type: string, title: string
    >"""

# The properties kept in silver, in column order, and the subset of the raw feature schema that contains them.
SILVER_PROPERTIES = ("title", "place", "sig", "mag", "magType", "time", "updated")
FEATURE_SCHEMA = """struct<
    id: string,
    geometry: struct<coordinates: array<double>>,
    properties: struct<
        title: string, place: string, sig: bigint, mag: double, magType: string, time: bigint, updated: bigint
    >>"""

SILVER_SCHEMA = """
    id string, longitude double, latitude double, elevation double, title string, place_description string,
    sig bigint, mag double, magType string, time timestamp_ntz, updated timestamp_ntz"""
GOLD_SCHEMA = f"{SILVER_SCHEMA}, country_code string, sig_class string"

SILVER_COLUMNS = tuple(field.split()[0] for field in SILVER_SCHEMA.split(","))
GOLD_COLUMNS = tuple(field.split()[0] for field in GOLD_SCHEMA.split(","))

RESPONSE_METADATA_SCHEMA = """
    response_id bigint, collector_id bigint, window_start date, window_end date,
    fetched_at timestamp_ntz, status int"""
RESPONSES_SCHEMA = f"{RESPONSE_METADATA_SCHEMA}, body string"

COUNTS_SCHEMA = """
    count_id bigint, collector_id bigint, window_start date, window_end date, fetched_at timestamp_ntz,
    status int, body string"""

LANDED_FILES_SCHEMA = (
    "collector_id bigint, file_name string, landed_at timestamp_ntz, content string"
)

PLACES_SCHEMA = """
    place_id bigint, latitude double, longitude double, cc string, place_name string, region_name string"""
PLACE_EDITS_SCHEMA = """
    edit_id bigint, place_id bigint, edit_kind string, latitude double, longitude double, cc string"""

REPORT_FILTERS_SCHEMA = """
    filter_id bigint, time_from timestamp_ntz, time_to timestamp_ntz, classes array<string>,
    picks array<struct<country_code: string, sig_class: string>>"""
DRILL_REQUESTS_SCHEMA = "request_id bigint, times array<timestamp_ntz>"
