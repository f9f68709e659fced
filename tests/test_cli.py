"""End-to-end tests for CLI arguments, output tables and exit codes."""

from datetime import datetime

import pytest

from tests.support import feature, to_sorted_tuples, write_dataset
from tremorline.cli import main
from tremorline.named_queries import discover_named_queries


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    days = (1, 3, 5, 6)
    features = [
        feature(f"day {day}", datetime(2024, 1, day, 12), mag=float(day), sig=100 * day)
        for day in days
    ]
    places = [{"place_id": 1, "latitude": 0.0, "longitude": 0.0, "cc": "AA"}]
    events = [{"id": "stored", "time": datetime(2024, 1, 4), "sig": 1}]
    return write_dataset(
        tmp_path_factory.mktemp("cli"),
        feed_features=features,
        places=places,
        stored_events=events,
    )


def run(command: str) -> int:
    return main(command.split())


def test_query_command_prints_results(data, capsys):
    assert run(f"query country_severity_summary --data {data}") == 0
    assert "Moderate" in capsys.readouterr().out


def test_list_command_prints_all_named_queries_with_descriptions(capsys):
    assert run("list") == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_named_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())
