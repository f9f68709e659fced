"""Compaction of many small, pretty-printed landed files into an archive that is cheap to store and scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_distinct,
    inline,
    json_object_keys,
    zeroifnull,
)

from tremorline import sql
from tremorline.functions.geojson import (
    feature_to_json_line,
    features_in_file,
    parse_feature,
)
from tremorline.functions.instants import from_epoch_millis, month_label
from tremorline.operators.file_names import is_data_file
from tremorline.scratch import new_scratch_path
from tremorline.session import run_concurrently
from tremorline.sources.dataset import read_table
from tremorline.sources.landing import FILE_KEY, explode_file_features
from tremorline.sources.tables import Table

_SOURCE_FILE_SCHEMA = "collector_id bigint, file_name string"


class FeatureArchive:
    """A JSON Lines archive, partitioned by event month, with one complete feature and its source file per line."""

    def __init__(self, spark: SparkSession, root: str):
        self.lines = Table(
            spark, f"{root}/features", "line string", by_month=True, file_format="text"
        )
        self.unreadable_files = Table(
            spark, f"{root}/unreadable_files", _SOURCE_FILE_SCHEMA
        )

    def rebuild(self, files: DataFrame) -> None:
        """Overwrite the archive with the features in ``files``, and record the files that cannot be parsed."""
        corrupt_files = files.filter(
            is_data_file() & features_in_file(col("content")).isNull()
        )
        event_time = from_epoch_millis(
            parse_feature("feature", "properties struct<time: bigint>")["properties"][
                "time"
            ]
        )
        month = month_label(event_time).alias("event_month")
        lines = explode_file_features(files, exact=True).select(
            feature_to_json_line(*FILE_KEY, "position"), month
        )
        run_concurrently(
            files.sparkSession,
            lambda: self.lines.replace(lines),
            lambda: self.unreadable_files.set_aside(corrupt_files.select(*FILE_KEY)),
        )

    def read(self, feature_type: str = "string") -> DataFrame:
        """Read every archived feature with its event month, source file and position in that file."""
        fields = parse_feature(
            "line", f"{_SOURCE_FILE_SCHEMA}, position int, feature {feature_type}"
        )
        return self.lines.read().select("event_month", inline(array(fields)))

    def inventory(self) -> DataFrame:
        """Count the archived features, distinct IDs, source files and properties per month."""
        features = self.read("struct<id: string, properties: string>")
        property_count = array_size(json_object_keys("feature.properties")).alias(
            "properties"
        )
        feature_stats = features.select(
            "event_month", *FILE_KEY, "feature.id", property_count
        )
        return feature_stats.groupBy("event_month").agg(
            count("*").alias("feature_count"),
            count_distinct("id").alias("distinct_ids"),
            count_distinct(*FILE_KEY).alias("source_files"),
            zeroifnull(F.sum("properties")).alias("property_count"),
        )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all landed files into an archive and return its monthly counts, to show that no data was lost."""
    archive = FeatureArchive(spark, new_scratch_path(spark, "archive"))
    archive.rebuild(read_table(spark, data_dir, "landed_files"))
    return archive.inventory()


BRONZE_COMPACTION_SQL = f"""
SELECT {sql.month_label("time")} AS event_month, count(*) AS feature_count, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT (collector_id, file_name)) AS source_files,
       coalesce(sum(len(json_keys(feature, '$.properties'))), 0)::BIGINT AS property_count
FROM {sql.flat_features(sql.DATA_FILES)} GROUP BY ALL"""
