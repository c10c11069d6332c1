"""Validate and transform raw JSON strings using Spark's built-in JSON functions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    arrays_overlap,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    length,
    lit,
    ltrim,
    map_entries,
    regexp_replace,
    reverse,
    size,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
    zip_with,
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DECIMAL_NUMBER = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"

# The `_NEXT_*` patterns match the next value of their type in well-formed JSON, capturing skipped text as `before`.
_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_STRING_VALUE = rf'\G(?<before>(?:{_QUOTED}\s*+:|[^"]++)*+){_QUOTED}'
_NEXT_NUMBER = rf'\G(?<before>(?:{_QUOTED}|[^"\d-]++)*+)[\d-][\d.eE+-]*+'


def is_json_object(text: Column) -> Column:
    """Return whether `text` is exactly one well-formed JSON object. Never returns null.

    Spark's JSON readers stop after the first value and ignore the rest. To detect trailing content, the text is
    parsed inside an array, followed by a hash-based sentinel that it cannot forge. The sentinel must come second.
    """
    sentinel = xxhash64(text).cast("string")
    json_array = concat(lit("["), text, lit(',{"_end":"'), sentinel, lit('"}]'))
    items = from_json(json_array, "array<struct<_end: string>>", _STRICT_JSON)
    return coalesce(
        text.rlike(r"\A\s*\{") & (get(items, 1)["_end"] == sentinel), lit(False)
    )


def decimal_number(text: Column) -> Column:
    """Parse a JSON number or quoted decimal number as a finite double; return null for anything else."""
    number = when(text.rlike(_DECIMAL_NUMBER), text).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def skeleton(document: Column) -> Column:
    """Mask well-formed JSON by replacing every string value with an empty string and every number with 0.

    Documents with the same fields and types share a skeleton, so they can be counted by structure.
    """
    masked = regexp_replace(document, _NEXT_STRING_VALUE, '${before}""')
    return regexp_replace(masked, _NEXT_NUMBER, "${before}0")


def members(json_object: Column) -> Column:
    """Return a JSON object's `(key, value)` entries in order, including duplicate keys.

    Strings are unquoted, JSON `null` becomes SQL null, and other values are returned as JSON text.
    """
    return map_entries(from_json(json_object, "map<string, string>"))


def deduplicate_keys(entries: Column) -> Column:
    """Deduplicate the entries returned by `members`, keeping the last value for each key."""
    keys = entries["key"]
    deduplicated = F.filter(
        entries,
        lambda entry, index: array_position(reverse(keys), entry["key"])
        == size(keys) - index,
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated
    )


def json_type(skeleton_value: Column) -> Column:
    """Return the JSON type name of a value from `members(skeleton(...))`."""
    return (
        when(skeleton_value.isNull(), "null")
        .when(skeleton_value == "", "string")
        .when(skeleton_value == "0", "number")
        .when(skeleton_value.startswith("{"), "object")
        .when(skeleton_value.startswith("["), "array")
        .otherwise("boolean")
    )


def upsert_members(json_object: Column, updates: Mapping[str, Column]) -> Column:
    """Upsert `updates` by key into a well-formed JSON object and return it on a single line.

    Other members keep their original text, unless the object must be reserialized to remove an existing key.
    """
    old_keys = json_object_keys(json_object)
    retained = when(
        arrays_overlap(old_keys, lit(list(updates))),
        _members_except(json_object, list(updates)),
    )
    retained = retained.otherwise(_strip_brackets(btrim(json_object, lit(" \t\r\n"))))
    single_line = btrim(regexp_replace(retained, r"[\r\n]\s*+", ""), lit(" \t"))
    new_members = _strip_brackets(
        to_json(struct(*(value.alias(key) for key, value in updates.items())))
    )
    return concat(
        lit("{"), ltrim(concat(single_line, lit(","), new_members), lit(",")), lit("}")
    )


def _members_except(json_object: Column, excluded_keys: list[str]) -> Column:
    def serialize_member(entry: Column, skeleton_entry: Column) -> Column:
        value = when(
            json_type(skeleton_entry["value"]) == "string",
            _quote_json_string(entry["value"]),
        )
        text = concat(
            _quote_json_string(entry["key"]),
            lit(":"),
            coalesce(value, entry["value"], lit("null")),
        )
        return when(~entry["key"].isin(excluded_keys), text)

    return array_join(
        zip_with(
            members(json_object), members(skeleton(json_object)), serialize_member
        ),
        ",",
    )


def _quote_json_string(text: Column) -> Column:
    return _strip_brackets(to_json(array(text)))


def _strip_brackets(text: Column) -> Column:
    return substring(text, 2, length(text) - 2)
