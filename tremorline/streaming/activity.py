"""Streaming activity metrics: sliding-window counts per network and swarm detection per grid cell."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
)

from tremorline import sql
from tremorline.functions.geometry import grid_cell, has_valid_coordinates
from tremorline.functions.instants import (
    epoch_micros,
    floor_div,
    from_epoch_millis,
    duration_micros,
)
from tremorline.functions.severity import rollup_event_metrics
from tremorline.scratch import materialize, new_scratch_path
from tremorline.session import run_concurrently
from tremorline.sources.tables import BatchTable
from tremorline.streaming.jobs import StreamJob, replay_deliveries

WINDOW_LENGTH = timedelta(hours=24)
WINDOW_SLIDE = timedelta(hours=6)
# A gap longer than SESSION_GAP ends a session. A session with at least MIN_SWARM_EVENTS events is a swarm.
SESSION_GAP = timedelta(hours=3)
MIN_SWARM_EVENTS = 5

_CELL_KEY = ["cell_lat", "cell_lon"]
# The number of windows that contain each event, and the number of consecutive windows per bitmask.
_WINDOWS_PER_EVENT = WINDOW_LENGTH // WINDOW_SLIDE
_BITMASK_BLOCK_SIZE = 32


def _time_bucket(column: str, duration: timedelta) -> Column:
    return floor_div(epoch_micros(col(column)), duration_micros(duration))


def _count_new_events(batch_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Count the IDs in ``batch_df`` per network and window, excluding those already counted there by ``previous_df``.

    Window membership is encoded as a bitmask, so each ID is shuffled about once instead of once per window.
    """
    first_slot = col("slot") - (_WINDOWS_PER_EVENT - 1)
    blocks = explode(
        sequence(
            floor_div(first_slot, _BITMASK_BLOCK_SIZE),
            floor_div(col("slot"), _BITMASK_BLOCK_SIZE),
        )
    )
    combined_df = batch_df.unionByName(
        previous_df.withColumn("counted", lit(True)), allowMissingColumns=True
    )
    # Bit n represents the window starting n slots into the block. Windows starting before the block are shifted out.
    offset = (col("slot") - col("block") * _BITMASK_BLOCK_SIZE).cast("int")
    mask = shiftright(
        call_function(
            "shiftleft", lit(2**_WINDOWS_PER_EVENT - 1).cast("bigint"), offset
        ),
        _WINDOWS_PER_EVENT - 1,
    )
    new_windows_mask = bit_or(mask) - bit_or(when(col("counted"), mask).otherwise(0))
    id_masks_df = (
        combined_df.withColumn("block", blocks)
        .groupBy("net", "block", "id")
        .agg(new_windows_mask.alias("mask"))
    )

    bits_df = (
        id_masks_df.groupBy("net", "block", "mask")
        .count()
        .withColumn("bit", explode(lit(list(range(_BITMASK_BLOCK_SIZE)))))
    )
    window_start_slot = (col("block") * _BITMASK_BLOCK_SIZE + col("bit")).alias(
        "first_slot"
    )
    return bits_df.filter(getbit("mask", "bit") == 1).select(
        "net", window_start_slot, col("count").alias("event_count")
    )


class SlidingActivity(StreamJob):
    """Tracks the distinct event count and maximum magnitude per network over sliding event-time windows.

    A batch increments a window's count only for IDs that no earlier batch has counted in that window.
    """

    columns = ("id", "net", "time", "mag")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._sightings = BatchTable(
            spark,
            f"{root}/sightings",
            "id string, net string, slot bigint",
            merge=lambda df: df.distinct(),
        )
        self._windows = BatchTable(
            spark,
            f"{root}/windows",
            "net string, first_slot bigint, event_count bigint, max_mag double",
            merge=lambda df: df.groupBy("net", "first_slot").agg(
                *rollup_event_metrics()
            ),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropna(subset=["id", "time"]).select(
            "id", "net", _time_bucket("time", WINDOW_SLIDE).alias("slot"), "mag"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_df = self._sightings.changes_near(
            batch_df.select("id"), before=batch_id
        )
        window_start_slots = explode(
            sequence(col("slot") - (_WINDOWS_PER_EVENT - 1), "slot")
        ).alias("first_slot")
        max_mag_df = (
            batch_df.groupBy("net", "slot")
            .agg(F.max("mag").alias("max_mag"))
            .select("net", window_start_slots, "max_mag")
        )
        changes_df = _count_new_events(batch_df, previous_df).unionByName(
            max_mag_df, allowMissingColumns=True
        )
        run_concurrently(
            self.spark,
            lambda: self._windows.update(batch_id, self._windows.merge(changes_df)),
            lambda: self._sightings.update(batch_id, batch_df.drop("mag")),
        )

    def read(self) -> DataFrame:
        window_start = from_epoch_millis(
            col("first_slot") * (WINDOW_SLIDE // timedelta(milliseconds=1))
        )
        bounds = [
            window_start.alias("window_start"),
            (window_start + lit(WINDOW_LENGTH)).alias("window_end"),
        ]
        return self._windows.read().select("net", *bounds, "event_count", "max_mag")


def _merge_sessions(intervals_df: DataFrame, *aggregations: Column) -> DataFrame:
    """Merge each cell's time intervals into sessions, splitting on gaps longer than ``SESSION_GAP``."""
    cell_window = Window.partitionBy(*_CELL_KEY).orderBy("first_time", "last_time")
    max_previous_end = F.max("last_time").over(
        cell_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.withColumn(
        "starts", col("first_time") > max_previous_end + lit(SESSION_GAP)
    )
    by_session = flagged_df.withColumn(
        "burst", count_if("starts").over(cell_window)
    ).groupBy(*_CELL_KEY, "burst")
    bounds = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]
    return by_session.agg(*bounds, *aggregations).drop("burst")


def _get_current_sessions(stored: DataFrame) -> DataFrame:
    """Merge stored sessions into current ones. Sessions only grow, so each metric's maximum is its current value."""
    return _merge_sessions(
        stored,
        F.max("event_count").alias("event_count"),
        F.max("max_mag").alias("max_mag"),
    )


def _time_partition() -> Column:
    """Map ``slot`` to one of 64 partition values, rotating every 1,024 slots (about four months)."""
    return pmod(shiftright("slot", 10), lit(64)).cast("int").alias("season")


class SwarmDetector(StreamJob):
    """Detects swarms by sessionizing events per one-degree cell. A late event may merge two sessions.

    A slot is a time bucket as long as the session gap, so its events share a session and one row per cell and slot
    is enough. A batch recounts only the affected sessions and reads only the partitions that contain them.
    """

    columns = ("id", "time", "latitude", "longitude", "mag")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        cell_schema = "cell_lat int, cell_lon int"
        self._sightings = BatchTable(
            spark,
            f"{root}/sightings",
            f"{cell_schema}, slot bigint, id string, season int",
            merge=lambda df: df.distinct(),
            divided_by="season",
        )
        self._bursts = BatchTable(
            spark,
            f"{root}/bursts",
            f"{cell_schema}, first_time timestamp_ntz, last_time timestamp_ntz, event_count bigint, max_mag double",
            merge=_get_current_sessions,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.dropna(subset=["id", "time"]).filter(
            has_valid_coordinates()
        )
        return valid_df.select(
            *grid_cell(1),
            _time_bucket("time", SESSION_GAP).alias("slot"),
            "id",
            "time",
            "mag",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sightings.update(
            batch_id, batch_df.select(*_CELL_KEY, "slot", "id", _time_partition())
        )
        new_intervals_df = batch_df.groupBy(*_CELL_KEY, "slot").agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.max("mag").alias("max_mag"),
        )
        previous_df = self._bursts.changes_near(
            batch_df.select(*_CELL_KEY).distinct(), before=batch_id
        )
        intervals_df = previous_df.unionByName(
            new_intervals_df, allowMissingColumns=True
        )
        sessions_df = _merge_sessions(
            intervals_df,
            F.max("max_mag").alias("max_mag"),
            count("slot").alias("new_slots"),
        )
        slots = sequence(
            _time_bucket("first_time", SESSION_GAP),
            _time_bucket("last_time", SESSION_GAP),
        )
        affected_df = materialize(
            sessions_df.filter(col("new_slots") > 0).withColumn("slot", explode(slots))
        )
        session_events_df = self.sightings_around(affected_df).join(
            affected_df, [*_CELL_KEY, "slot"]
        )
        by_session = session_events_df.groupBy(
            *_CELL_KEY, "first_time", "last_time", "max_mag"
        )
        self._bursts.update(
            batch_id, by_session.agg(count_distinct("id").alias("event_count"))
        )

    def sightings_around(self, slots_df: DataFrame) -> DataFrame:
        """Read the stored event records from the partitions that cover the given ``slot`` values."""
        partition_values = [
            row.season
            for row in slots_df.select(_time_partition()).distinct().collect()
        ]
        return self._sightings.changes().filter(col("season").isin(partition_values))

    def read(self) -> DataFrame:
        return self._bursts.read().filter(col("event_count") >= MIN_SWARM_EVENTS)


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return each network's activity in 24-hour windows that slide every six hours."""
    return replay_deliveries(
        SlidingActivity(spark, new_scratch_path(spark, "sliding-activity")), data_dir
    )


def stream_swarm_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full feed and return the detected swarms."""
    return replay_deliveries(
        SwarmDetector(spark, new_scratch_path(spark, "swarms")), data_dir
    )


STREAM_SLIDING_ACTIVITY_SQL = f"""
SELECT net, time_bucket(INTERVAL 6 HOUR, time) - to_hours(back) AS window_start,
       window_start + INTERVAL 24 HOUR AS window_end, count(DISTINCT id) AS event_count, max(mag) AS max_mag
FROM {sql.DELIVERIES}, range(0, 24, 6) AS offsets(back) WHERE id IS NOT NULL AND time IS NOT NULL GROUP BY ALL"""

STREAM_SWARM_SESSIONS_SQL = f"""
WITH placed AS (
    SELECT {sql.grid_cell(1)}, id, time, mag FROM {sql.DELIVERIES}
    WHERE id IS NOT NULL AND time IS NOT NULL AND {sql.VALID_COORDINATES}),
marked AS (
    SELECT *, time > lag(time) OVER (PARTITION BY cell_lat, cell_lon ORDER BY time) + INTERVAL 3 HOUR AS starts
    FROM placed),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY cell_lat, cell_lon ORDER BY time) AS burst FROM marked)
SELECT cell_lat, cell_lon, min(time) AS first_time, max(time) AS last_time,
       count(DISTINCT id) AS event_count, max(mag) AS max_mag
FROM numbered GROUP BY cell_lat, cell_lon, burst HAVING count(DISTINCT id) >= 5"""
