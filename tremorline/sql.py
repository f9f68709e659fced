"""Pieces of DuckDB SQL shared by the ``*_SQL`` constants beside the queries.

Those constants state a query's result in the plainest way, with no regard for speed, and the tests hold
each query to its statement. So that a mistake in the code cannot reach its statement, they share no constants.
Relations are written in brackets so that they can stand after FROM.
"""

from collections.abc import Callable, Sequence

SILVER = "id, longitude, latitude, elevation, title, place_description, sig, mag, magType, time, updated"
LATEST_REVISION_ORDER = tuple(
    "updated longitude latitude elevation title place_description sig mag magType time".split()
)
EVENT_METRICS = "count(id) AS event_count, max(mag) AS max_mag"
VALID_COORDINATES = (
    "abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT isnan(latitude + longitude)"
)

DELIVERIES = """(
    SELECT id, geometry.coordinates[1] AS longitude, geometry.coordinates[2] AS latitude,
           geometry.coordinates[3] AS elevation, properties.title, properties.place AS place_description,
           properties.sig, properties.mag, properties.magType, epoch_ms(properties.time) AS time,
           epoch_ms(properties.updated) AS updated, properties.status, net, delivered_at
    FROM feed_features)"""

# Responses and files with ``features``, which is null unless they are readable.
RESPONSES = """(
    SELECT * EXCLUDE (body, parsed),
           CASE WHEN json_type(parsed, '$.features') = 'ARRAY' THEN json_extract(parsed, '$.features[*]') END
               AS features
    FROM (SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body END AS parsed FROM feed_responses))"""
VALID_RESPONSES = f"(SELECT * FROM {RESPONSES} WHERE features IS NOT NULL)"
DATA_FILES = """(
    SELECT * EXCLUDE (content, parsed),
           CASE WHEN json_type(parsed) = 'ARRAY' THEN json_extract(parsed, '$[*]') END AS features
    FROM (SELECT *, CASE WHEN json_valid(content) THEN content END AS parsed FROM landed_files)
    WHERE ends_with(file_name, '_event_data.json'))"""


def sig_class(sig: str = "sig") -> str:
    return f"CASE WHEN {sig} < 100 THEN 'Low' WHEN {sig} < 500 THEN 'Moderate' ELSE 'High' END"


def month_label(time: str) -> str:
    return f"coalesce(strftime({time}, '%Y-%m'), 'unknown')"


def grid_cell(degrees: int) -> str:
    return f"floor(latitude / {degrees})::INT AS cell_lat, floor(longitude / {degrees})::INT AS cell_lon"


def days(first: str, last: str) -> str:
    """One ``day`` per date, both ends included."""
    return f"(SELECT unnest(generate_series({first}, {last}, INTERVAL 1 DAY))::DATE AS day)"


def squared_degrees(a: str, b: str) -> str:
    north = f"({a}.latitude - {b}.latitude)"
    east = f"({a}.longitude - {b}.longitude)"
    return f"({north} * {north} + {east} * {east})"


def km(a: str, b: str) -> str:
    """The haversine distance between the positions of two rows."""
    return f"""(2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians({a}.latitude - {b}.latitude) / 2), 2) + cos(radians({a}.latitude))
        * cos(radians({b}.latitude)) * pow(sin(radians({a}.longitude - {b}.longitude) / 2), 2)))))"""


def flat_features(source: str) -> str:
    """One row per element of ``features``: the source's columns, position, the raw feature and silver's."""

    def number(name: str, data_type: str) -> str:
        path = f"'$.properties.{name}'"
        return f"CASE WHEN json_type(feature, {path}) <> 'VARCHAR' THEN try_cast(feature ->> {path} AS {data_type}) END"

    return f"""(
    SELECT *, feature ->> '$.id' AS id,
           (feature ->> '$.geometry.coordinates[0]')::DOUBLE AS longitude,
           (feature ->> '$.geometry.coordinates[1]')::DOUBLE AS latitude,
           (feature ->> '$.geometry.coordinates[2]')::DOUBLE AS elevation,
           feature ->> '$.properties.title' AS title, feature ->> '$.properties.place' AS place_description,
           {number("sig", "BIGINT")} AS sig, {number("mag", "DOUBLE")} AS mag,
           feature ->> '$.properties.magType' AS magType,
           epoch_ms({number("time", "BIGINT")}) AS time, epoch_ms({number("updated", "BIGINT")}) AS updated
    FROM (SELECT * EXCLUDE (features), (generate_subscripts(features, 1) - 1)::INT AS position,
                 unnest(features) AS feature FROM {source}))"""


def greatest(source: str, keys: str, order: Sequence[str], where: str = "true") -> str:
    """Per key, the row that is greatest in the given columns among those that pass ``where``."""
    descending = ", ".join(f"{name} DESC NULLS LAST" for name in order)
    return f"""(
    SELECT * FROM {source} WHERE {where} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {descending}) = 1)"""


def latest(
    source: str, order: Sequence[str] = LATEST_REVISION_ORDER, where: str = "true"
) -> str:
    """One row per non-null id."""
    return greatest(source, "id", order, f"id IS NOT NULL AND {where}")


def unseen(source: str, table: str) -> str:
    """The silver columns of the source's latest revisions whose id the table lacks."""
    return f"(SELECT {SILVER} FROM {latest(source)} ANTI JOIN {table} USING (id))"


def with_nearest_place(
    source: str,
    places: str = "places",
    distance: Callable[[str, str], str] = squared_degrees,
    where: str = "true",
) -> str:
    """The source with ``place_id``, ``country_code`` and ``distance``, found by trying every place."""
    return f"""(
    WITH asked AS MATERIALIZED (SELECT * FROM {source}),
    points AS (SELECT DISTINCT latitude, longitude FROM asked WHERE isfinite(latitude + longitude) AND {where}),
    shortest AS MATERIALIZED (
        SELECT e.latitude, e.longitude, min({distance("e", "p")}) AS distance FROM points e, {places} p GROUP BY ALL),
    answers AS (
        SELECT e.latitude, e.longitude, min(place_id) AS place_id, arg_min(cc, place_id) AS country_code, distance
        FROM shortest e JOIN {places} p ON {distance("e", "p")} = distance GROUP BY ALL)
    SELECT * FROM asked LEFT JOIN answers USING (latitude, longitude))"""


def gold(source: str) -> str:
    """The source with ``country_code`` and ``sig_class``."""
    return f"(SELECT * EXCLUDE (place_id, distance), {sig_class()} AS sig_class FROM {with_nearest_place(source)})"


STORED_GOLD = gold("stored_events")
