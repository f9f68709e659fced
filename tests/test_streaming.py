"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import os
from collections.abc import Callable, Iterable
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.support import assert_same_table, feature, make_df, run_sql, to_sorted_tuples
from tremorline.operators.filters import split_by_time
from tremorline.schemas import FEED_FEATURES_SCHEMA
from tremorline.sources.dataset import read_gazetteer, read_table
from tremorline.streaming import activity, alerts, health, live_tables
from tremorline.streaming.jobs import StreamJob, read_delivery_stream, replay_deliveries


def crash_after_writing(job: StreamJob, run_job: Callable[[], None]) -> None:
    """Fail the next micro-batch after its writes but before the checkpoint commit, so it is replayed on restart."""
    original_write_batch = job.write_batch

    def write_and_fail(batch_df: DataFrame, batch_id: int) -> None:
        original_write_batch(batch_df, batch_id)
        raise RuntimeError("lost before the commit")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost before the commit"
    ):
        patch.setattr(job, "write_batch", write_and_fail)
        run_job()


def process_batches(
    job: StreamJob, batches: Iterable[DataFrame], input_dir: str
) -> DataFrame:
    for index, batch_df in enumerate(batches):
        batch_df.write.mode("append").parquet(input_dir)
        if index == 1:
            crash_after_writing(
                job, lambda: job.catch_up(read_delivery_stream(job.spark, input_dir))
            )
        job.catch_up(read_delivery_stream(job.spark, input_dir))
    return job.read()


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        pytest.param(
            activity.SlidingActivity,
            activity.STREAM_SLIDING_ACTIVITY_SQL,
            id="sliding activity",
        ),
        pytest.param(
            activity.SwarmDetector, activity.STREAM_SWARM_SESSIONS_SQL, id="swarms"
        ),
        pytest.param(
            alerts.ReviewWatch, alerts.STREAM_REVIEW_WAIT_SQL, id="waiting solutions"
        ),
        pytest.param(
            health.FeedHealth, health.STREAM_FEED_HEALTH_SQL, id="feed health"
        ),
        pytest.param(
            live_tables.LatestRevisions,
            live_tables.STREAM_LATEST_REVISION_SQL,
            id="latest revisions",
        ),
        pytest.param(
            live_tables.LiveMap, live_tables.STREAM_MAP_SUMMARY_SQL, id="live map"
        ),
    ],
)
def test_out_of_order_deliveries_and_crash_do_not_change_result(
    spark, awkward, tmp_path, job_type, statement
):
    lookups = (
        [read_gazetteer(spark, awkward)] if job_type is live_tables.LiveMap else []
    )
    job = job_type(spark, str(tmp_path / "job"), *lookups)
    batches = read_table(spark, awkward, "feed_features").randomSplit(
        [1.0, 1.0, 1.0], seed=1
    )
    assert_same_table(
        process_batches(job, batches, str(tmp_path / "inbox")).toArrow(),
        run_sql(statement, awkward),
    )


def test_replay_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        revisions_df = replay_deliveries(
            live_tables.LatestRevisions(spark, str(tmp_path)), awkward
        )
    assert_same_table(
        revisions_df.toArrow(), run_sql(live_tables.STREAM_LATEST_REVISION_SQL, awkward)
    )


def chronological_batches(spark, data_dir: str) -> list[DataFrame]:
    boundaries = [datetime(2021, 7, 1, 4), datetime(2024, 6, 24, 4)]
    return split_by_time(
        read_table(spark, data_dir, "feed_features"), "delivered_at", boundaries
    )


def test_alerts_are_emitted_exactly_once_after_crash(spark, awkward, tmp_path):
    job = alerts.HighAlerts(
        spark, str(tmp_path / "job"), read_gazetteer(spark, awkward)
    )
    alerts_df = process_batches(
        job, chronological_batches(spark, awkward), str(tmp_path / "inbox")
    )
    assert_same_table(
        alerts_df.toArrow(), run_sql(alerts.STREAM_HIGH_ALERTS_SQL, awkward)
    )


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    job = health.FeedHealth(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    for year in (2024, 2020):
        existing_files = set(input_dir.glob("*.parquet"))
        make_df(
            spark, FEED_FEATURES_SCHEMA, [{"delivered_at": datetime(year, 1, 1)}]
        ).write.parquet(str(input_dir), mode="append")
        for path in set(input_dir.glob("*.parquet")) - existing_files:
            os.utime(path, (datetime(year, 1, 1).timestamp(),) * 2)
        job.catch_up(read_delivery_stream(spark, str(input_dir)))
    assert to_sorted_tuples(job.read(), "deliveries") == [(1,), (1,)]


def test_swarm_detector_prunes_unaffected_time_partitions(spark, tmp_path):
    job = activity.SwarmDetector(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    swarms = (
        [feature(event_id, datetime(year, 1, 1)) for event_id in "abcde"]
        for year in (2020, 2024)
    )
    old_df, new_df = (make_df(spark, FEED_FEATURES_SCHEMA, swarm) for swarm in swarms)
    process_batches(job, [old_df], input_dir)
    for path in (tmp_path / "job" / "sightings").rglob("*.parquet"):
        path.write_text("Spoilt on purpose, so that reading it would fail.")
    assert to_sorted_tuples(
        process_batches(job, [new_df], input_dir), "event_count"
    ) == [(5,), (5,)]
