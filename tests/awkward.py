"""Test tables sampled from small pools of edge-case values to cover combinations of ties, nulls and boundary values.

All data, including the malformed JSON, is synthetic.
"""

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from tests.support import to_epoch_millis

_SKEWED_ID = "hot"
_IDS = [
    None,
    "",
    " ",
    "e1 ",
    "E1",
    "é",
    "\U0001f30b",
    "￮",
    *(f"e{i}" for i in range(260)),
]
_NETWORKS = [None, "aa", "aa", "bb", "BB"]
_DAYS = [
    datetime(1969, 12, 31),
    datetime(2020, 1, 1),
    datetime(2020, 2, 29),
    datetime(2021, 7, 1),
    datetime(2023, 1, 1),
    datetime(2024, 1, 1),
    *(datetime(2024, 6, day) for day in (21, 23, 24, 28, 30)),
    datetime(2024, 7, 1),
]
_OFFSETS = [
    *(timedelta(milliseconds=millis) for millis in (0, 0, -1, 1, 16_000, 16_001)),
    *(timedelta(hours=hours) for hours in (3, 6, 24, 7 * 24, 10 * 24, 30 * 24)),
]
_POINTS = [
    *[(10.0, 20.0)] * 3,
    *((10.0 + step * 0.17, 20.0) for step in range(1, 7)),
    *((longitude, 0.25) for longitude in (180.0, -180.0, 179.95, -179.9)),
    (0.0, 90.0),
    (120.0, 89.9),
    (-45.0, -90.0),
    (0.0, 0.0),
    (-0.25, -0.5),
    (200.0, 5.0),
    (5.0, -120.0),
    (None, 3.0),
    (3.0, None),
]
_MAGS = [
    None,
    -9.99,
    -2.0,
    0.05,
    2.5,
    3.0,
    3.0,
    3.0,
    4.0,
    4.45,
    6.0,
    6.0,
    7.1,
    10.0,
    10.5,
]
_SIGS = [None, -1, 99, 100, 499, 500, 900]
_TEXTS = [
    None,
    "",
    " , ",
    "12 km NNE of Old Town, North",
    " 5KM sw OF Äby,Upper , Vale ",
    "123456 km N of Far",
    "7 km NNEE of Near,",
    '3 km E of "Quote"\\\nsecond, line',
    "9 km W of ",
    "Open Sea\r",
]
_MAG_TYPES = [None, "", "ml", " ML", "mw", "Mw ", "md"]
_STATUSES = [
    None,
    "automatic",
    "automatic",
    "reviewed",
    "reviewed",
    "deleted",
    "Deleted",
]
_CLASSES = [None, "Low", "Moderate", "High", "high"]
_CODES = ["NA", "AA", "BB", "CC"]
_WINDOWS = [
    (date(2019, 12, 1), date(2020, 1, 5)),
    (date(2020, 1, 1), date(2020, 3, 1)),
    (date(2020, 1, 1), date(2021, 7, 1)),
    (date(2021, 7, 1), date(2023, 1, 1)),
    (date(2023, 1, 1), date(2023, 1, 1)),
    (date(2024, 1, 2), date(2024, 1, 1)),
    (date(2024, 6, 28), date(2024, 6, 29)),
    (date(2024, 6, 29), date(2024, 6, 30)),
    (date(2024, 6, 30), date(2024, 7, 1)),
    (date(2024, 6, 30), date(2024, 7, 9)),
]
_FILE_NAMES = [
    "2024-06-30_event_data.json",
    "2024-06-29_event_data.json",
    "2024-06-30_EVENT_DATA.json",
    "2024-01-02T03:18:55.1Z_event_data.json",
    "2024-01-02T03:18:55.2Z_event_data.json",
    "2024-01-02T03:18:55.3Z_event_data.json",
    "2024-01-02_031855_1_event_data.json",
    "2024-01-02_031855_02_event_data.json",
    "2024-01-02T::_event_data.json",
    "2024-01-02_000000_event_data.json",
    "_event_data.json",
    ".hidden [1] 100%_event_data.json",
    "a:b_event_data.json",
    "a_event_data.json:b_event_data.json",
    "notes: old.txt",
]


class _RandomDataGenerator(Random):
    def id(self) -> str | None:
        return (
            _SKEWED_ID
            if self.random() < 1 / 3
            else self.choice(_IDS[:8] if self.random() < 0.1 else _IDS)
        )

    def time(self, days: list[datetime] = _DAYS) -> datetime:
        return self.choice(days) + self.choice(_OFFSETS)

    def mostly(self, value: object) -> object:
        return None if self.random() < 0.06 else value

    def some(self, make_item, max_size: int) -> list:
        return [make_item() for _ in range(self.randint(0, max_size))]

    def feature(self) -> dict:
        coordinates = [*self.choice(_POINTS), self.choice([None, -1.5, 10.0])][
            : self.choice([0, 1, 2, *[3] * 20])
        ]
        properties = {
            "mag": self.choice(_MAGS),
            "place": self.choice(_TEXTS),
            "time": self.mostly(to_epoch_millis(self.time())),
            "updated": self.mostly(to_epoch_millis(self.time(_DAYS[-2:]))),
            "felt": self.choice([None, 0, 12]),
            "cdi": self.choice([None, 2.5]),
            "status": self.choice(_STATUSES),
            "sig": self.choice(_SIGS),
            "ids": self.choice(
                [
                    *[None] * 8,
                    "",
                    ",,",
                    f", {self.choice(_IDS[1:])} ,x{self.randrange(40)},",
                ]
            ),
            "magType": self.choice(_MAG_TYPES),
            "type": self.choice([None, "quake", "explosion", "quarry blast"]),
            "title": self.choice(_TEXTS[:4]),
        }
        geometry = {"type": "Point", "coordinates": self.mostly(coordinates)}
        return {
            "id": self.id(),
            "geometry": self.mostly(geometry),
            "properties": self.mostly(properties),
        }

    def raw_feature(self) -> dict:
        feature = self.feature()
        feature["id"] = self.choice([feature["id"], f"new{self.randrange(30)}"])
        if feature["properties"]:
            wrong_type_value = self.choice(["n/a", "7"])
            feature["properties"][
                self.choice(["mag", "sig", "time", "updated", *["Mag"] * 6])
            ] = wrong_type_value
            feature["properties"]["extra"] = self.choice(
                [None, True, 1, 2.5e-7, [1, "a"], {"deep": {"er": None}}]
            )
            del feature["properties"][self.choice(list(feature["properties"]))]
        return {key: value for key, value in feature.items() if self.random() > 0.03}

    def damaged(self, text: str) -> str:
        corrupt_payloads = [
            "",
            text[:-1],
            text[: len(text) // 2],
            f"{text} x",
            f"{text},{text}",
        ]
        corrupt_payloads += ["null", "{}", '{"features": {}}']
        return self.choice(corrupt_payloads) if self.random() < 0.25 else text

    def stored_event(self) -> dict:
        longitude, latitude = self.choice([*_POINTS, (math.nan, 1.0), (1.0, math.nan)])
        return {
            "id": self.id(),
            "longitude": longitude,
            "latitude": latitude,
            "elevation": self.choice([None, 10.0]),
            "title": self.choice(_TEXTS[:4]),
            "place_description": self.choice(_TEXTS),
            "sig": self.choice(_SIGS),
            "mag": self.choice(_MAGS),
            "magType": self.choice(_MAG_TYPES),
            "time": self.mostly(
                self.time(_DAYS[3:])
                + timedelta(microseconds=self.choice([0, 0, 0, 700]))
            ),
            "updated": self.mostly(self.time(_DAYS[4:])),
        }

    def response(self, response_id: int) -> dict:
        start, end = self.choice(_WINDOWS)
        return {
            "response_id": response_id,
            "collector_id": self.choice([1, 1, 1, 2, 3, -4]),
            "window_start": start,
            "window_end": end,
            "fetched_at": self.choice(_DAYS[-2:]) + self.choice(_OFFSETS[:4]),
            "status": self.choice([*[200] * 7, None, 204, 429, 503]),
            "body": self.mostly(
                self.damaged(json.dumps({"features": self.some(self.raw_feature, 6)}))
            ),
        }

    def landed_file(self, collector_id: int, file_name: str) -> dict:
        content = json.dumps(
            self.some(self.raw_feature, 8), indent=4, ensure_ascii=self.random() < 0.5
        )
        landed_at = self.choice(_DAYS[4:7])
        return dict(
            collector_id=collector_id,
            file_name=file_name,
            landed_at=landed_at,
            content=self.damaged(content),
        )

    def place(self, place_id: int) -> dict:
        nearby_point = self.choice(
            [
                (10.5, 20.125),
                (10.5, 20.125),
                (9.5, 19.875),
                (-179.5, 0.5),
                (171.0, 0.0),
                (33.0, 88.0),
            ]
        )
        longitude, latitude = self.choice(
            [nearby_point, (self.uniform(-180, 180), self.uniform(-90, 90))]
        )
        return {
            "place_id": place_id,
            "latitude": latitude,
            "longitude": longitude,
            "cc": self.choice(_CODES),
        }

    def place_edit(self, edit_id: int) -> dict:
        place = self.place(self.randrange(70))
        place[self.choice(["latitude", "longitude", "cc", *["unused"] * 9])] = None
        return {
            **place,
            "edit_id": edit_id,
            "edit_kind": self.choice(["put", "put", "drop", "PUT"]),
        }

    def report_filter(self, filter_id: int) -> dict:
        def make_selection() -> object:
            return self.mostly(
                {
                    "country_code": self.choice([None, *_CODES]),
                    "sig_class": self.choice(_CLASSES),
                }
            )

        return {
            "filter_id": filter_id,
            "time_from": self.choice(
                [None, datetime(1, 1, 1), self.time(), self.time()]
            ),
            "time_to": self.choice(
                [None, datetime(9999, 12, 31), self.time(), self.time()]
            ),
            "classes": self.mostly(self.some(lambda: self.choice(_CLASSES), 3)),
            "picks": self.mostly(self.some(make_selection, 3)),
        }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every table, skewed so that about a third of the events share one id."""
    generator = _RandomDataGenerator(seed)
    features = [
        {
            **generator.feature(),
            "net": generator.choice(_NETWORKS),
            "delivered_at": generator.time(_DAYS[1:]),
        }
        for _ in range(900)
    ]
    stored_events = [generator.stored_event() for _ in range(600)]
    files = [
        (collector_id, name)
        for collector_id in (1, 2, 3, -4)
        for name in _FILE_NAMES
        if generator.random() < 0.8
    ]
    times = [event["time"] for event in stored_events[:40]] + [
        None,
        datetime(1999, 1, 1),
    ]
    return {
        "feed_features": features + features[:30],
        "stored_events": stored_events + stored_events[:30],
        "feed_responses": [
            generator.response(response_id)
            for response_id in generator.sample(range(1000), 130)
        ],
        "landed_files": [generator.landed_file(*file) for file in files],
        "places": [
            generator.place(place_id) for place_id in generator.sample(range(60), 60)
        ],
        "place_edits": [generator.place_edit(edit_id) for edit_id in range(60)],
        "report_filters": [
            generator.report_filter(filter_id) for filter_id in range(60)
        ],
        "drill_requests": [
            {
                "request_id": request_id,
                "times": generator.mostly(
                    generator.some(lambda: generator.choice(times), 6)
                ),
            }
            for request_id in range(40)
        ],
    }
