"""Strict JSON parsing. Input that is not exactly one well-formed value returns null."""

from __future__ import annotations

from pyspark.sql import SparkSession


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value of duplicate JSON keys in this session; Spark rejects them by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_value(text: str) -> str:
    """Parse ``text`` into a variant, or null unless it is exactly one JSON value."""
    # The parser stops after the first value, so wrap the input in an array with its own hash as a
    # sentinel. The parser reaches the sentinel only if the input has no trailing content.
    sentinel = f"string(xxhash64({text}))"
    wrapped = f"""try_parse_json(concat('[', {text}, ',"', {sentinel}, '"]'))"""
    return f"""transform(
        array(try_cast({wrapped} AS array<variant>)),
        items -> IF(size(items) = 2 AND string(get(items, 1)) = {sentinel}, get(items, 0), NULL))[0]"""


def parse_typed_value(text: str, sql_type: str) -> str:
    """Parse ``text`` into a struct or array, or null unless it is a single JSON value of that type.

    A field that does not match the schema becomes null without affecting the others. Duplicate
    keys keep their last value; unlike variant parsing, this does not need ``allow_duplicate_keys``.
    """
    # Trailing content could close an array wrapper or an object wrapper early, but not both.
    wrapped = f"""from_json(
        concat('{{"value":', {text}, ',"is_whole":true}}'), 'value {sql_type}, is_whole boolean',
        map('allowSingleQuotes', 'false'))"""
    return f"""IF(json_array_length(concat('[', {text}, ',0]')) = 2,
        get(filter(array({wrapped}), member -> member.is_whole), 0).value, NULL)"""


def parse_object(text: str) -> str:
    """Parse ``text`` into a variant, or null unless it is exactly one JSON object."""
    return f"IF({text} RLIKE r'^\\s*[{{]', {parse_value(text)}, NULL)"


def json_type(schema: str) -> str:
    """Map a variant's SQL schema, or a prefix of it, to a JSON type. A JSON null returns null."""
    return f"""decode(left({schema}, 4), 'VOID', NULL, 'STRI', 'string', 'BOOL', 'boolean',
        'ARRA', 'array', 'OBJE', 'object', 'number')"""


def typed_field(variant: str, path: str, sql_type: str) -> str:
    """Extract the ``string`` or ``double`` at ``path``, or null if missing or of another type."""
    # Any value can be cast to string, but only a JSON string can be cast to binary.
    as_binary, as_string = (
        f"try_variant_get({variant}, '$.{path}', '{t}')" for t in ("binary", "string")
    )
    if sql_type == "string":
        return f"string({as_binary})"
    return f"IF({as_binary} IS NULL, try_cast({as_string} AS {sql_type}), NULL)"


def object_entries(variant: str) -> str:
    """Return a JSON object's ``(key, value)`` entries, or null if the variant is not an object."""
    return f"map_entries(try_cast({variant} AS map<string, variant>))"
