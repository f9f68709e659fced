"""Tests comparing the spatiotemporal analyses, including their skew code paths, with brute-force references."""

from datetime import datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import assert_same_table, run_sql, to_sorted_tuples, write_dataset
from tremorline.operators.proximity import SkewConfig, near_pairs
from tremorline.seismicity import (
    aftershocks,
    declustering,
    exposure,
    sequences,
    triggers,
)
from tremorline.seismicity.catalogue import (
    build_catalogue,
    located_events,
    located_events_sql,
)
from tremorline.sources.dataset import read_silver, read_table

START = datetime(2023, 5, 1)
# Low thresholds trigger tile splitting on test-sized data.
AGGRESSIVE_SKEW_CONFIG = SkewConfig(targets=20, pairs=400, last_pairs=0)


def load_located_events(data_dir: str, min_mag: float = float("-inf")) -> pd.DataFrame:
    return run_sql(f"SELECT * FROM {located_events_sql(min_mag)}", data_dir).to_pandas()


@pytest.fixture(scope="module")
def swarm(spark, tmp_path_factory) -> str:
    """Write a dense antimeridian swarm, sparse nearby events, identical events and a chain of decreasing magnitude."""
    rng = Random(1)

    def make_event(latitude: float, longitude: float, hours: float, mag: float) -> dict:
        wrapped_longitude = (longitude + 180) % 360 - 180
        return {
            "latitude": latitude,
            "longitude": wrapped_longitude,
            "time": START + timedelta(hours=hours),
            "mag": mag,
        }

    def make_random_event(stddev_degrees: float, max_hours: float) -> dict:
        mag = round(2.5 + rng.expovariate(0.9), 1)
        return make_event(
            rng.gauss(10, stddev_degrees),
            rng.gauss(180, stddev_degrees),
            round(rng.uniform(0, max_hours), 2),
            mag,
        )

    events = [make_random_event(0.08, 30) for _ in range(500)] + [
        make_random_event(0.6, 1500) for _ in range(500)
    ]
    events += [make_event(10.3, 179.7, 40, 3.3)] * 150
    events += [
        make_event(-30, 0.17 * step, 20 * step, 5.9 - step / 100) for step in range(120)
    ]
    stored_events = [
        {**row, "id": f"s{numeric_id}"}
        for numeric_id, row in zip(rng.sample(range(9999), len(events)), events)
    ]
    places = [
        {**make_random_event(0.9, 1), "place_id": place_id, "cc": "AA"}
        for place_id in range(80)
    ]
    return write_dataset(
        tmp_path_factory.mktemp("swarm"), stored_events=stored_events, places=places
    )


def test_declustered_catalogue(spark, data_dir):
    expected = brute_force.decluster_events(load_located_events(data_dir, 3))
    assert (
        to_sorted_tuples(declustering.declustered_catalogue(spark, data_dir))
        == expected
    )


def test_event_sequences(spark, data_dir):
    assert to_sorted_tuples(
        sequences.event_sequences(spark, data_dir)
    ) == brute_force.find_sequences(load_located_events(data_dir, 2.5))


def expected_decay_exponents(data_dir: str) -> list[tuple]:
    aftershock_delays = {
        event_id: days[days > 0]
        for event_id, days in brute_force.neighbour_delays(
            load_located_events(data_dir)
        ).items()
    }
    return [
        (
            event_id,
            len(days),
            pytest.approx(brute_force.estimate_decay_exponent(days), abs=2e-4),
        )
        for event_id, days in sorted(aftershock_delays.items())
        if len(days) >= 10
    ]


def test_aftershock_decay_fit(spark, data_dir):
    assert to_sorted_tuples(
        aftershocks.aftershock_decay_fit(spark, data_dir)
    ) == expected_decay_exponents(data_dir)


def test_splitting_skewed_tiles_does_not_change_decay_fit(spark, swarm):
    catalogue_df = build_catalogue(read_silver(spark, swarm))
    default_fit = to_sorted_tuples(aftershocks.fit_decay(catalogue_df))
    split_fit = to_sorted_tuples(
        aftershocks.fit_decay(catalogue_df, crowding=AGGRESSIVE_SKEW_CONFIG)
    )
    assert default_fit == expected_decay_exponents(swarm)
    assert split_fit == [
        (event_id, count, pytest.approx(decay, abs=1e-12))
        for event_id, count, decay in default_fit
    ]


def test_multi_pass_swarm_declustering_matches_brute_force(spark, swarm):
    actual_df = declustering.decluster(
        build_catalogue(read_silver(spark, swarm), 3), top_count=60
    )
    assert to_sorted_tuples(actual_df) == brute_force.decluster_events(
        load_located_events(swarm, 3)
    )


def test_swarm_sequences_match_brute_force(spark, swarm):
    expected = brute_force.find_sequences(load_located_events(swarm, 2.5))
    assert to_sorted_tuples(sequences.event_sequences(spark, swarm)) == expected
    assert (
        to_sorted_tuples(
            sequences.find_sequences(
                build_catalogue(read_silver(spark, swarm), 2.5),
                crowding=AGGRESSIVE_SKEW_CONFIG,
            )
        )
        == expected
    )


def test_swarm_triggers_match_brute_force(spark, swarm):
    actual_df = triggers.find_triggers(
        build_catalogue(read_silver(spark, swarm), 2.5), crowding=AGGRESSIVE_SKEW_CONFIG
    )
    assert to_sorted_tuples(actual_df, "id", "parent_id") == brute_force.find_parents(
        load_located_events(swarm, 2.5)
    )


def test_find_triggers_avoids_join_explosion_on_tied_timestamps(
    spark, tmp_path, monkeypatch
):
    rng, pair_counts = np.random.default_rng(2), []
    events_pdf = pd.DataFrame(
        {
            "latitude": rng.normal(10, 0.3, 50_000),
            "longitude": rng.normal(20, 0.3, 50_000),
        }
    )
    events_pdf["mag"] = (2.5 + rng.exponential(0.45, len(events_pdf))).round(2)
    events_pdf["time"] = START + pd.to_timedelta(
        rng.integers(3, size=len(events_pdf)), "D"
    )
    events_pdf["id"] = [f"{index:05d}" for index in events_pdf.index]

    def near_pairs_spy(*args: object):
        pair_counts.append((pairs_df := near_pairs(*args)).count())
        return pairs_df

    monkeypatch.setattr(triggers, "near_pairs", near_pairs_spy)
    catalogue_df = build_catalogue(
        read_silver(
            spark, write_dataset(tmp_path, stored_events=events_pdf.to_dict("records"))
        ),
        2.5,
    )
    parent_by_id = dict(
        to_sorted_tuples(triggers.find_triggers(catalogue_df), "id", "parent_id")
    )
    assert sum(pair_counts) < 100 * len(events_pdf)

    ranked_pdf = catalogue_df.toPandas().sort_values(
        ["t", "id"], ascending=[False, True]
    )
    for event in ranked_pdf.sample(400, random_state=0).itertuples():
        chord_lengths = np.linalg.norm(
            ranked_pdf[[*"xyz"]] - [event.x, event.y, event.z], axis=1
        )
        within_radius = 2 * 6371 * np.arcsin(chord_lengths / 2) <= 50
        candidate_ids = ranked_pdf["id"][
            within_radius
            & (ranked_pdf["t"] < event.t)
            & (ranked_pdf["mag"] >= event.mag)
        ]
        assert parent_by_id[event.id] == next(iter(candidate_ids), None)


def test_swarm_aftershock_counts_match_reference_sql(spark, swarm):
    counts_df = aftershocks.count_neighbours(
        build_catalogue(read_silver(spark, swarm)), AGGRESSIVE_SKEW_CONFIG
    )
    assert_same_table(
        counts_df.toArrow(), run_sql(aftershocks.AFTERSHOCK_COUNTS_SQL, swarm)
    )


def test_swarm_exposure_matches_reference_sql(spark, swarm):
    exposure_df = exposure.compute_exposure(
        read_table(spark, swarm, "places"), located_events(read_silver(spark, swarm), 4)
    )
    assert_same_table(
        exposure_df.toArrow(), run_sql(exposure.PLACE_EXPOSURE_SQL, swarm)
    )
