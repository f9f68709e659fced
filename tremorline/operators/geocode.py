"""Reverse geocoding: find the nearest known places to a point and derive its country."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, get, greatest, when
from pyspark.sql.types import StringType

from tremorline.functions.geometry import arc_km, unit_vector
from tremorline.operators.cell_index import CellIndex
from tremorline.operators.nearest_join import nearest_join
from tremorline.scratch import materialize

# At this limit, the broadcast is about 20 MB and the index grows to about 200 MB per Python worker.
MAX_BROADCAST_PLACES = 500_000
_MATCHES_SCHEMA = (
    "array<struct<squared_distance: double, place_id: bigint, cc: string>>"
)


@dataclass(frozen=True)
class DistanceMetric:
    """Distance metric that projects points to coordinates within ``extent`` of zero, or null outside its domain."""

    coordinates: Callable[[Column, Column], list[Column]]
    extent: float
    distance: Callable[[Column], Column]


def _to_planar_coordinates(latitude: Column, longitude: Column) -> list[Column]:
    return [latitude.cast("double"), longitude.cast("double")]


def _to_unit_vector(latitude: Column, longitude: Column) -> list[Column]:
    is_valid = latitude.between(-90, 90) & longitude.between(-180, 180)
    return [when(is_valid, component) for component in unit_vector(latitude, longitude)]


# Squared Euclidean distance in degrees, with no wraparound at the antimeridian.
PLANAR = DistanceMetric(_to_planar_coordinates, 180.0, lambda sq_dist: sq_dist)
# Great-circle distance in kilometres.
GREAT_CIRCLE = DistanceMetric(_to_unit_vector, 1.0, arc_km)


class _BroadcastLookup:
    """Vectorised lookup UDFs backed by a broadcast copy of the places."""

    def __init__(self, spark: SparkSession, places: pa.Table, count: int):
        places = places.sort_by("place_id")
        sites = places.drop_columns(["place_id", "cc"]).to_pandas()
        # Among places with identical coordinates, only the ``count`` lowest ids can ever be returned.
        sites = sites.groupby(list(sites.columns), sort=False).head(count)
        labels = {
            name: places[name].combine_chunks().take(sites.index.to_numpy())
            for name in ("place_id", "cc")
        }
        self._places = spark.sparkContext.broadcast(
            {"sites": sites.to_numpy().T.copy(), **labels}
        )
        self._count = count

    def matches(self, coordinates: Sequence[Column]) -> Column:
        """Return the nearest places as an array of (squared_distance, place_id, cc) structs."""

        @arrow_udf(_MATCHES_SCHEMA)
        def nearest_places(*axes: pa.Array) -> pa.Array:
            valid_mask, indices, sq_dists = self._search(axes)
            labels = [
                self._places.value[name].take(indices.ravel())
                for name in ("place_id", "cc")
            ]
            structs = pa.StructArray.from_arrays(
                [sq_dists.ravel(), *labels], ["squared_distance", "place_id", "cc"]
            )
            offsets = np.append(0, valid_mask.cumsum()) * indices.shape[1]
            return pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), structs, mask=pa.array(~valid_mask)
            )

        return nearest_places(*coordinates)

    def country(self, coordinates: Sequence[Column]) -> Column:
        """Return only the nearest place's country code, which is much cheaper to serialise than a full match."""

        @arrow_udf(StringType())
        def country_code(*axes: pa.Array) -> pa.Array:
            valid_mask, indices, _ = self._search(axes)
            place_idx = np.zeros(len(valid_mask), dtype=int)
            place_idx[valid_mask] = indices[:, 0]
            return self._places.value["cc"].take(pa.array(place_idx, mask=~valid_mask))

        return country_code(*coordinates)

    def _search(
        self, axes: Sequence[pa.Array]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of matched points, plus the indices and squared distances of their nearest places."""
        lookup_data = self._places.value
        points = np.stack([axis.to_numpy(zero_copy_only=False) for axis in axes])
        if not lookup_data["sites"].size:
            return (
                np.zeros(points.shape[1], dtype=bool),
                np.empty((0, 1), dtype=int),
                np.empty((0, 1)),
            )
        # Cache the index on the broadcast value, which a worker reuses across tasks.
        if "index" not in lookup_data:
            lookup_data["index"] = CellIndex(lookup_data["sites"], self._count)
        valid_mask = np.isfinite(points).all(axis=0)
        return valid_mask, *lookup_data["index"].nearest(
            points.compress(valid_mask, axis=1)
        )


class Gazetteer:
    """Nearest-neighbour lookup over known places (``place_id``, ``latitude``, ``longitude``, ``cc``).

    Lookups are exact and have no distance limit; ties are broken by lowest id. Up to
    ``broadcast_places`` places are broadcast to avoid shuffling the input. Larger gazetteers
    fall back to a join, with identical results.
    """

    def __init__(self, places: DataFrame, broadcast_places: int = MAX_BROADCAST_PLACES):
        self.places = places
        self._broadcast_places = broadcast_places
        self._lookups: dict[tuple[DistanceMetric, int], _BroadcastLookup | None] = {}

    def with_nearest(
        self,
        df: DataFrame,
        metric: DistanceMetric = PLANAR,
        count: int = 1,
        latitude: str = "latitude",
        longitude: str = "longitude",
    ) -> DataFrame:
        """Add ``nearest``: the closest places as (squared_distance, place_id, cc), null without valid coordinates."""
        coordinates = metric.coordinates(col(latitude), col(longitude))
        if lookup := self._lookup(metric, count):
            return df.withColumn("nearest", lookup.matches(coordinates))
        places = self._located_places(metric)
        axes = places.columns[2:]
        projected_df = df.withColumns(dict(zip(axes, coordinates)))
        matches = nearest_join(
            _filter_finite_coordinates(projected_df.select(*axes), axes),
            places,
            metric.extent,
            count,
        )
        return projected_df.join(materialize(matches), axes, "left").select(
            *df.columns, "nearest"
        )

    def reverse_geocode(
        self, df: DataFrame, metric: DistanceMetric = PLANAR
    ) -> DataFrame:
        """Add ``place_id``, ``country_code`` and ``distance`` (in the metric's unit) of the nearest place."""
        match = get("nearest", 0)
        place_cols = {
            "place_id": match["place_id"],
            "country_code": match["cc"],
            "distance": metric.distance(match["squared_distance"]),
        }
        return self.with_nearest(df, metric).withColumns(place_cols).drop("nearest")

    def with_country(
        self,
        df: DataFrame,
        latitude: str = "latitude",
        longitude: str = "longitude",
        name: str = "country_code",
    ) -> DataFrame:
        """Add the country code of the place nearest to the given coordinate columns, by planar distance."""
        if lookup := self._lookup(PLANAR, 1):
            return df.withColumn(
                name, lookup.country(PLANAR.coordinates(col(latitude), col(longitude)))
            )
        matched_df = self.with_nearest(df, PLANAR, 1, latitude, longitude)
        return matched_df.withColumn(name, get("nearest", 0)["cc"]).drop("nearest")

    def _located_places(self, metric: DistanceMetric) -> DataFrame:
        coordinates = metric.coordinates(col("latitude"), col("longitude"))
        axes = [f"_axis_{index}" for index in range(len(coordinates))]
        return _filter_finite_coordinates(
            self.places.select("place_id", "cc", *coordinates).toDF(
                "place_id", "cc", *axes
            ),
            axes,
        )

    def _lookup(self, metric: DistanceMetric, count: int) -> _BroadcastLookup | None:
        if (metric, count) not in self._lookups:
            # Collecting one extra row is enough to detect that the broadcast limit is exceeded.
            places = (
                self._located_places(metric).limit(self._broadcast_places + 1).toArrow()
            )
            can_broadcast = places.num_rows <= self._broadcast_places
            self._lookups[metric, count] = (
                _BroadcastLookup(self.places.sparkSession, places, count)
                if can_broadcast
                else None
            )
        return self._lookups[metric, count]


def _filter_finite_coordinates(df: DataFrame, axes: Sequence[str]) -> DataFrame:
    return df.where(greatest(*map(F.abs, axes)) < float("inf")).dropna(
        subset=list(axes)
    )
