"""Parse place descriptions such as "12 km NNE of Some Town, Some Region"."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    trim,
)

from tremorline.sources.dataset import read_silver

_BEARING_PATTERN = r"(?i)^([0-9]{1,5}) ?km ([NESW]{1,3}) of "


def _null_if_blank(text: Column) -> Column:
    return nullif(trim(text), lit(""))


def parse_place_description(description: Column) -> list[Column]:
    """Extract ``distance_km``, ``direction``, ``town`` and ``region`` from the first line. Missing parts are null."""
    line = trim(substring_index(description, "\n", 1))
    location = regexp_replace(line, _BEARING_PATTERN, "")
    region = substring_index(location, ",", -1)
    return [
        _null_if_blank(regexp_extract(line, _BEARING_PATTERN, 1))
        .cast("int")
        .alias("distance_km"),
        _null_if_blank(
            translate(regexp_extract(line, _BEARING_PATTERN, 2), "nesw", "NESW")
        ).alias("direction"),
        _null_if_blank(left(location, length(location) - length(region) - 1)).alias(
            "town"
        ),
        _null_if_blank(region).alias("region"),
    ]


def place_text_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct stored place description with its parsed parts and row count."""
    counts = (
        read_silver(spark, data_dir)
        .dropna(subset="place_description")
        .groupBy("place_description")
        .count()
    )
    parts = parse_place_description(col("place_description"))
    return counts.select("place_description", *parts, col("count").alias("row_count"))


PLACE_TEXT_PARTS_SQL = r"""
SELECT place_description, nullif(part.km, '')::INT AS distance_km, nullif(upper(part.bearing), '') AS direction,
       nullif(trim(part.town, ' '), '') AS town, nullif(trim(part.region, ' '), '') AS region, row_count
FROM (SELECT place_description, count(*) AS row_count,
             regexp_extract(trim(split_part(place_description, chr(10), 1), ' '),
                            '(?s)^(?:([0-9]{1,5}) ?[kK][mM] ([NESWnesw]{1,3}) [oO][fF] )?(?:(.*),)?(.*)$',
                            ['km', 'bearing', 'town', 'region']) AS part
      FROM stored_events WHERE place_description IS NOT NULL GROUP BY place_description)"""
