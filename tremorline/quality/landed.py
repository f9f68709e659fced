"""Audit the collectors' landing directories for unusable files, unsafe file names and schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_size,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    struct,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from tremorline import sql
from tremorline.functions.geojson import features_in_file, json_type, parse_feature
from tremorline.functions.instants import from_epoch_millis
from tremorline.operators.file_names import is_data_file, plan_renames
from tremorline.schemas import SILVER_PROPERTIES
from tremorline.sources.dataset import read_table
from tremorline.sources.landing import FILE_KEY, explode_file_features

_NUMERIC_PROPERTIES = ("mag", "sig", "time", "updated")


def _variant_to_timestamp(value: Column) -> Column:
    """Convert a VARIANT of epoch milliseconds to a timestamp. Strings yield null, even numeric ones."""
    return from_epoch_millis(
        when(json_type(value) == "number", try_variant_get(value, "$", "bigint"))
    )


def _extract_audit_fields(features: Column) -> Column:
    """Extract each raw feature's ``id`` and ``time``, and flag whether any numeric property is a string."""

    def to_audit_struct(feature: Column) -> Column:
        properties = feature["properties"]
        is_mistyped = array_contains(
            array(*(json_type(properties[name]) for name in _NUMERIC_PROPERTIES)),
            "string",
        )
        return struct(
            feature["id"].alias("id"),
            _variant_to_timestamp(properties["time"]).alias("time"),
            is_mistyped.alias("mistyped"),
        )

    variant_fields = ", ".join(f"{name}: variant" for name in _NUMERIC_PROPERTIES)
    parsed = transform(
        features,
        lambda feature: parse_feature(
            feature, f"id string, properties struct<{variant_fields}>"
        ),
    )
    return transform(parsed, to_audit_struct)


def audit_files(files: DataFrame) -> DataFrame:
    """Compute each file's ``state`` (ok, empty, unreadable or ignored) and feature statistics without a shuffle."""
    audit_records = when(
        is_data_file(), _extract_audit_fields(features_in_file(col("content")))
    )
    state = (
        when(~is_data_file(), "ignored")
        .when(col("facts").isNull(), "unreadable")
        .when(array_size("facts") == 0, "empty")
        .otherwise("ok")
    )
    return files.select(*FILE_KEY, audit_records.alias("facts")).select(
        *FILE_KEY,
        state.alias("state"),
        array_size("facts").cast("bigint").alias("feature_count"),
        array_size(array_distinct(array_compact("facts.id")))
        .cast("bigint")
        .alias("distinct_ids"),
        array_size(F.filter("facts", lambda record: record["mistyped"]))
        .cast("bigint")
        .alias("mistyped_count"),
        array_min("facts.time").alias("first_time"),
        array_max("facts.time").alias("last_time"),
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Profile each property name and JSON type: its frequency, event time range, and whether silver includes it."""
    parsed = parse_feature("feature", "properties map<string, variant>")
    features = explode_file_features(files).select(*FILE_KEY, inline(array(parsed)))
    features = features.withColumn(
        "time", _variant_to_timestamp(try_element_at("properties", lit("time")))
    )
    properties = features.select(
        *FILE_KEY, "time", explode("properties").alias("property_name", "value")
    )
    property_stats = properties.groupBy(
        "property_name", json_type(col("value")).alias("json_type")
    ).agg(
        count("*").alias("feature_count"),
        count_distinct(*FILE_KEY).alias("file_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    return property_stats.withColumn(
        "in_silver", col("property_name").isin(*SILVER_PROPERTIES)
    )


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed file can be loaded, along with its feature statistics."""
    return audit_files(read_table(spark, data_dir, "landed_files"))


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the properties of landed features with the silver schema."""
    return detect_schema_drift(read_table(spark, data_dir, "landed_files"))


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a target name for each landed file that has no colons and does not overwrite another file."""
    return plan_renames(read_table(spark, data_dir, "landed_files"))


LANDED_FILE_AUDIT_SQL = f"""
WITH contents AS (
    SELECT collector_id, file_name, count(DISTINCT id) AS ids, min(time) AS first_time, max(time) AS last_time,
           count(*) FILTER (list_contains(json_type(feature, ['$.properties.mag', '$.properties.sig',
               '$.properties.time', '$.properties.updated']), 'VARCHAR')) AS mistyped
    FROM {sql.flat_features(sql.DATA_FILES)} GROUP BY ALL)
SELECT collector_id, file_name,
       CASE WHEN NOT ends_with(file_name, '_event_data.json') THEN 'ignored' WHEN features IS NULL THEN 'unreadable'
            WHEN len(features) = 0 THEN 'empty' ELSE 'ok' END AS state,
       len(features) AS feature_count, coalesce(ids, len(features)) AS distinct_ids,
       coalesce(mistyped, len(features)) AS mistyped_count, first_time, last_time
FROM landed_files LEFT JOIN {sql.DATA_FILES} USING (collector_id, file_name)
LEFT JOIN contents USING (collector_id, file_name)"""

BRONZE_SCHEMA_DRIFT_SQL = f"""
SELECT p.key AS property_name,
       CASE WHEN p.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN p.type = 'VARCHAR' THEN 'string'
            ELSE lower(p.type) END AS json_type,
       count(*) AS feature_count, count(DISTINCT (collector_id, file_name)) AS file_count,
       min(time) AS first_time, max(time) AS last_time,
       p.key IN ('title', 'place', 'sig', 'mag', 'magType', 'time', 'updated') AS in_silver
FROM {sql.flat_features(sql.DATA_FILES)} f, json_each(f.feature, '$.properties') p
WHERE json_type(f.feature, '$.properties') = 'OBJECT' GROUP BY ALL"""
