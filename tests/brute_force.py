"""Brute-force reference implementations of the analyses that compare all pairs of events."""

from datetime import timedelta
from itertools import count
from string import digits

import numpy as np
import pandas as pd


def distances_km(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """Return the pairwise haversine distances between the rows of ``left`` and ``right``."""
    lat_a, lon_a = (
        np.radians(left[column].to_numpy())[:, None]
        for column in ("latitude", "longitude")
    )
    lat_b, lon_b = (
        np.radians(right[column].to_numpy()) for column in ("latitude", "longitude")
    )
    haversine = (
        np.sin((lat_a - lat_b) / 2) ** 2
        + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_a - lon_b) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def _pairwise_delays(events: pd.DataFrame) -> np.ndarray:
    """Return a matrix whose entry (i, j) is the time of event j minus the time of event i."""
    times = events["time"].to_numpy().astype("datetime64[us]")
    return times - times[:, None]


def _proximity_mask(
    events: pd.DataFrame, radius_km: float, time_window: timedelta
) -> np.ndarray:
    return (distances_km(events, events) <= radius_km) & (
        abs(_pairwise_delays(events)) <= np.timedelta64(time_window)
    )


def _sort_by_magnitude(events: pd.DataFrame) -> pd.DataFrame:
    return events.sort_values(
        ["mag", "time", "id"], ascending=[False, True, True], ignore_index=True
    )


def decluster_events(events: pd.DataFrame) -> list[tuple]:
    events = _sort_by_magnitude(events)
    is_neighbour = _proximity_mask(events, 50, timedelta(days=10))
    mainshocks = []
    rows = []
    for index, event_id in enumerate(events["id"]):
        mainshock = next(
            (candidate for candidate in mainshocks if is_neighbour[index, candidate]),
            index,
        )
        if mainshock == index:
            mainshocks.append(index)
        rows.append((event_id, mainshock == index, events["id"][mainshock]))
    return sorted(rows)


def find_sequences(events: pd.DataFrame) -> list[tuple]:
    events = _sort_by_magnitude(events)
    adjacency = _proximity_mask(events, 20, timedelta(hours=24))
    unvisited = np.ones(len(events), dtype=bool)
    rows = []
    while unvisited.any():
        component = adjacency[unvisited.argmax()]
        while ((expanded := adjacency[component].any(axis=0)) != component).any():
            component = expanded
        event_ids = list(events["id"][component])
        rows += [
            (event_id, min(event_ids), len(event_ids), event_id == event_ids[0])
            for event_id in event_ids
        ]
        unvisited &= ~component
    return sorted(rows)


def find_parents(events: pd.DataFrame) -> list[tuple]:
    events = events.sort_values(
        ["time", "id"], ascending=[False, True], ignore_index=True
    )
    mags = events["mag"].to_numpy()
    candidates = (
        _proximity_mask(events, 50, timedelta(days=7))
        & (_pairwise_delays(events) < 0)
        & (mags >= mags[:, None])
    )
    parent_ids = [
        events["id"][row.argmax()] if row.any() else None for row in candidates
    ]
    return sorted(zip(events["id"], parent_ids))


def neighbour_delays(events: pd.DataFrame) -> dict[str, np.ndarray]:
    """Map each event of magnitude 6 or more to the signed delays, in days, of smaller events within 100 km and 30 days."""
    mags = events["mag"].to_numpy()
    is_neighbour = _proximity_mask(events, 100, timedelta(days=30)) & (
        mags < mags[:, None]
    )
    delay_days = _pairwise_delays(events) / np.timedelta64(1, "D")
    return {
        events["id"][index]: delay_days[index, is_neighbour[index]]
        for index in np.flatnonzero(mags >= 6)
    }


def estimate_decay_exponent(delays: np.ndarray) -> float:
    """Find the maximum-likelihood exponent by grid search over 28,000 evenly spaced values, none exactly 1."""
    exponents = np.linspace(0.2, 3, 28_000)
    normalizer = (30.05 ** (1 - exponents) - 0.05 ** (1 - exponents)) / (1 - exponents)
    return exponents[
        (-exponents * np.log(delays + 0.05).mean() - np.log(normalizer)).argmax()
    ]


def resolve_safe_names(names: list[str]) -> dict[str, str]:
    """Map each file name in a directory to its safe name, resolving collisions by trying suffixes in order."""
    suffix = "_event_data.json"
    safe_names = {name: name for name in names}
    for name in sorted(name for name in names if name.endswith(suffix) and ":" in name):
        timestamp = name.partition(suffix)[0]
        stem = f"{timestamp[:10]}_{''.join(filter(digits.__contains__, timestamp[11:19])) or '000000'}"
        candidates = (
            f"{stem}_{index}{suffix}" if index else stem + suffix for index in count()
        )
        safe_names[name] = next(
            candidate
            for candidate in candidates
            if candidate not in {*safe_names, *safe_names.values()}
        )
    return safe_names
