"""GeoJSON parsing. Raw features are kept as JSON strings to preserve unknown keys, nulls and mistyped values."""

import json
import uuid
from collections.abc import Callable
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    create_map,
    from_json,
    get,
    ifnull,
    lit,
    regexp_replace,
    rtrim,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    when,
)

from tremorline.schemas import FEATURE_SCHEMA

# Spark's parser accepts non-standard JSON by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Maps VARIANT types to JSON type names. Any type not listed is a number.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}
# The first pattern detects numbers that may exceed a double's precision or range. The second captures everything up to
# the next number outside a string, and then the number itself.
_EXCEEDS_DOUBLE_PATTERN = r"[0-9](?:[0-9.]{16}|[eE][-+]?[0-9]{3})"
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([-0-9][-+.eE0-9]*+)'


def _parse_json_array(text: Column, field: str | None = None) -> Column:
    """Return the raw elements of the top-level array, or of the array in ``field``; null if the JSON is malformed."""
    # The parser returns partial results on error and ignores content after the first value. Wrapping the text in an
    # envelope with a trailing sentinel detects both cases. The marker is random, so the input cannot spoof it.
    marker = f"m{uuid.uuid4().hex}"
    schema, sentinel = (
        (f"struct<{field}: array<string>>", {field: [marker]})
        if field
        else ("array<string>", [marker])
    )
    wrapped = concat(lit(f'{{"{marker}":['), text, lit(f",{json.dumps(sentinel)}]}}"))
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"}
    parsed = from_json(wrapped, f"{marker} array<{schema}>, fault string", options)

    def unwrap(envelope: Column) -> Column:
        arrays = envelope[marker][field] if field else envelope[marker]
        return when(
            envelope["fault"].isNull() & (get(arrays, 1) == array(lit(marker))),
            arrays[0],
        )

    # Binding the result to a lambda variable parses the text only once, even though it is referenced several times.
    return transform(array(parsed), unwrap)[0]


def features_in_body(body: Column) -> Column:
    """Extract the ``features`` of a response body; null unless it is a well-formed object with such an array."""
    return _parse_json_array(body, "features")


def features_in_file(content: Column) -> Column:
    """Extract the raw features of a landed file; null unless it is a well-formed JSON array."""
    return _parse_json_array(content)


def with_exact_numbers(
    extract_features: Callable[[Column], Column], text: Column
) -> Column:
    """Extract raw features without the precision loss caused by parsing numbers as doubles.

    For the few inputs that could be affected, numbers are quoted as marked strings before parsing and restored after.
    """
    marker = uuid.uuid4().hex
    rounded = extract_features(text)
    quoted = extract_features(
        regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{marker}$2"')
    )
    exact = transform(
        quoted, lambda feature: regexp_replace(feature, f'"{marker}([^"]*)"', "$1")
    )
    return when(
        text.rlike(_EXCEEDS_DOUBLE_PATTERN) & rounded.isNotNull(), exact
    ).otherwise(rounded)


def parse_feature(feature: Column | str, schema: str = FEATURE_SCHEMA) -> Column:
    """Parse a raw feature with the given schema. A mistyped value becomes null without affecting other fields."""
    return from_json(feature, schema, STRICT_JSON_OPTIONS)


def feature_to_json_line(*metadata_cols: Column | str) -> Column:
    """Serialize the given scalar columns, followed by the raw ``feature`` as a nested object, to one JSON line."""
    metadata_json = to_json(struct(*metadata_cols), {"ignoreNullFields": "false"})
    return concat(
        rtrim(metadata_json, lit("}")), lit(',"feature":'), "feature", lit("}")
    ).alias("line")


def json_type(value: Column) -> Column:
    """Return the JSON type name of a VARIANT: null, boolean, number, string, array or object."""
    type_names = create_map(*map(lit, chain.from_iterable(_JSON_TYPES.items())))
    return ifnull(
        try_element_at(type_names, substring_index(schema_of_variant(value), "<", 1)),
        lit("number"),
    )
