"""Parsers for text columns that hold a single JSON object or CSV record."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
_CSV_OPTIONS = {"escape": '"'}
_QUOTED_FIELD_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"'
_END_SENTINEL = "_end_of_text"

# Maps the variant types that parsed JSON can have to JSON type names.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}
# Captures either an object key with its colon, or the enclosing quotes of a string value.
_KEY_OR_STRING_PATTERN = r"""("(?:[^"\\]++|\\.)*+"\s*+:)|(")(?:[^"\\]++|\\.)*+(")"""


def parse_json_object(text: Column, fields: Mapping[str, str] | None = None) -> Column:
    """Parse a string that is exactly one JSON object; return null for any other input.

    Returns a struct of ``fields`` if given, otherwise a map of all keys to variants. Declare
    fields as "string" or "variant", the two types that accept any value.

    ``from_json`` ignores anything after the first value and can continue past a malformed string.
    The text is therefore wrapped in an array, followed by a sentinel holding the text's hash. It is
    valid only if no corrupt record is reported and the sentinel is the second element.
    """
    if fields is None:
        element_type = "map<string, variant>"
    else:
        field_types = {**fields, _END_SENTINEL: "bigint"}
        element_type = (
            "struct<"
            + ", ".join(f"`{name}`: {dtype}" for name, dtype in field_types.items())
            + ">"
        )
    text_hash = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"items":['),
        text,
        F.lit(f',{{"{_END_SENTINEL}":'),
        text_hash,
        F.lit("}]}"),
    )
    parsed = F.from_json(
        wrapped, f"items array<{element_type}>, flawed string", _JSON_OPTIONS
    )

    def unwrap_if_valid(wrapper: Column) -> Column:
        has_sentinel = (
            F.get(wrapper["items"], 1)[_END_SENTINEL].try_cast("bigint") == text_hash
        )
        return F.when(
            wrapper["flawed"].isNull() & has_sentinel, F.get(wrapper["items"], 0)
        )

    # Transform a single-element array so the JSON is parsed once for all references.
    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, object, array or null."""
    type_map = F.create_map(
        *(F.lit(item) for pair in _JSON_TYPES.items() for item in pair)
    )
    base_type = F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )
    return type_map[base_type]


def json_field_types(text: Column) -> Column:
    """Return a (key, value) entry per field of a JSON object, with its JSON type as the value.

    Types are string, number, boolean, object, array and null. For duplicate keys, only the last
    occurrence is kept. Returns null unless the text is exactly one JSON object.
    """
    # With all string values blanked, the first character of a value identifies its type.
    blanked_json = F.regexp_replace(text, _KEY_OR_STRING_PATTERN, "$1$2$3")
    type_by_prefix = {
        "": "string",
        "{": "object",
        "[": "array",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    type_map = F.create_map(
        *(F.lit(item) for pair in type_by_prefix.items() for item in pair)
    )

    def to_type_entry(entry: Column) -> Column:
        first_char = F.substring(F.coalesce(entry["value"], F.lit("null")), 1, 1)
        return entry.withField(
            "value", F.coalesce(type_map[first_char], F.lit("number"))
        )

    def deduplicate_keys(entries: Column) -> Column:
        def is_last(entry: Column, index: Column) -> Column:
            later_entries = F.slice(entries, index + 2, F.size(entries))
            return ~F.array_contains(later_entries["key"], entry["key"])

        has_unique_keys = F.size(F.array_distinct(entries["key"])) == F.size(entries)
        return F.when(has_unique_keys, entries).otherwise(F.filter(entries, is_last))

    entries = F.transform(
        F.map_entries(F.from_json(blanked_json, "map<string, string>")), to_type_entry
    )
    unique_entries = F.transform(F.array(entries), deduplicate_keys)[0]
    return F.when(parse_json_object(text, {}).isNotNull(), unique_entries)


def json_value(value: Column, dtype: str) -> Column:
    """Extract a "string", "double" or "bigint" from a variant; return null on a type mismatch.

    Values are not coerced: "5" and true are not numbers, 5 is not a string and 5.5 is not a bigint.
    """
    # Serialized JSON strings keep their quotes, so only actual numbers can be cast to double.
    serialized = F.to_json(value)
    converted = value.try_cast(dtype)
    if dtype == "string":
        return F.when(serialized.startswith('"'), converted)
    number = serialized.try_cast("double")
    return number if dtype == "double" else F.when(converted == number, converted)


def parse_csv_record(line: Column, names: Sequence[str]) -> list[Column]:
    """Parse the leading fields of a CSV line as strings: '' if empty, null if missing."""
    record = F.from_csv(
        line, ", ".join(f"`{name}` string" for name in names), _CSV_OPTIONS
    )
    field_count = (
        F.regexp_count(F.regexp_replace(line, _QUOTED_FIELD_PATTERN, ""), F.lit(","))
        + 1
    )
    return [
        F.coalesce(record[name], F.when(field_count > index, "")).alias(name)
        for index, name in enumerate(names)
    ]
