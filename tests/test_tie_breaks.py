"""Tie-breaking between rows of the same event. Expected orderings are defined independently of the code and its SQL."""

from datetime import datetime

import pytest

from tests.support import to_epoch_millis, to_sorted_tuples, write_dataset
from tremorline.named_queries import discover_named_queries
from tremorline.seismicity.catalogue import located_events
from tremorline.sources.dataset import read_silver

# A (low, high) pair for each column, far enough apart to be distinguishable in every query result.
VALUES = {
    "updated": (datetime(2024, 2, 1), datetime(2024, 2, 2)),
    "time": (datetime(2024, 1, 1, 0, 0, 1), datetime(2024, 1, 1, 0, 0, 2)),
    "longitude": (10.0, 10.02),
    "latitude": (20.0, 20.05),
    "elevation": (1.0, 2.0),
    "title": ("Z", "a"),
    "place_description": (None, ""),
    "sig": (500, 600),
    "mag": (5.0, 6.0),
    "magType": ("mb", "mw"),
    "status": ("automatic", "deleted"),
    "net": ("aa", "bb"),
}
PLACES = [
    {
        "place_id": 2 * lat_index + lon_index,
        "latitude": latitude,
        "longitude": longitude,
        "cc": f"{lat_index}{lon_index}",
    }
    for lat_index, latitude in enumerate(VALUES["latitude"])
    for lon_index, longitude in enumerate(VALUES["longitude"])
]
TIE_BREAK_COLUMNS = {
    "latest_events": "updated longitude latitude elevation title place_description sig mag magType time",
    "stale_stored_events": "updated mag sig latitude longitude",
    "revision_history": "mag sig status",
    "duplicate_reports": "updated time latitude longitude net",
    "stream_latest_revision": "updated time mag sig status",
    "stream_map_summary": "updated mag sig latitude longitude status",
    "stream_high_alerts": "sig mag time latitude longitude",
}
STORED_TIE_BREAK_COLUMNS = {
    "nearest_towns": "updated latitude longitude",
    "located_events": "updated time mag latitude longitude",
}
QUERIES = {
    **discover_named_queries(),
    "located_events": lambda spark, data_dir: located_events(
        read_silver(spark, data_dir)
    ),
}


def row(event_id: str, high_columns: list[str]) -> dict:
    return {
        "id": event_id,
        **{column: values[column in high_columns] for column, values in VALUES.items()},
    }


def delivery(flat: dict) -> dict:
    times = {name: to_epoch_millis(flat[name]) for name in ("time", "updated")}
    return {
        **flat,
        "delivered_at": datetime(2024, 3, 1),
        "geometry": {
            "coordinates": [flat["longitude"], flat["latitude"], flat["elevation"]]
        },
        "properties": {**flat, **times, "place": flat["place_description"]},
    }


@pytest.mark.parametrize(
    ("name", "order"), [*TIE_BREAK_COLUMNS.items(), *STORED_TIE_BREAK_COLUMNS.items()]
)
def test_earlier_tie_break_columns_take_precedence(
    spark, tmp_path_factory, name, order
):
    columns = order.split()
    winners = [row(column, [column]) for column in columns]
    losers = [row(column, columns[index + 1 :]) for index, column in enumerate(columns)]
    stale_rows = [
        {**row(column, []), "updated": datetime(2024, 1, 1)} for column in columns
    ]

    def run_query(rows: list[dict]) -> list[tuple]:
        tables = {
            "stored_events": rows if name in STORED_TIE_BREAK_COLUMNS else stale_rows,
            "feed_features": map(delivery, rows),
        }
        return to_sorted_tuples(
            QUERIES[name](
                spark,
                write_dataset(tmp_path_factory.mktemp("ties"), places=PLACES, **tables),
            )
        )

    assert (
        run_query(losers + winners)
        == run_query(winners + winners)
        != run_query(losers + losers)
    )
