"""Parse and serialize JSON objects stored in a string column.

Text that is not a single complete object yields only nulls. A missing field or a type mismatch
nulls only that field. Quoted numbers are type mismatches, an unquoted NaN is a number, and unknown
fields are ignored.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    from_json,
    lit,
    map_keys,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructType

from tillworks.functions.money import is_finite
from tillworks.schemas import extend

# A schema field with this name receives the raw text whenever any part of it fails to parse.
CORRUPT_RECORD_COLUMN = "_unread_text"

READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def decode_utf8(column: str) -> Column:
    """Decode a binary column to a string, or return null if it is not valid UTF-8.

    `format_string` replaces malformed bytes, so only valid text is unchanged by it. This check is
    much cheaper than `try_validate_utf8`.
    """
    text_sql = f"string({column})"
    return expr(f"IF(format_string('%s', {text_sql}) = {text_sql}, {text_sql}, NULL)")


def may_contain(column: str, word: str) -> Column:
    """Check whether JSON bytes may contain a lowercase word, literally or via Unicode escapes.

    This prefilter is much cheaper than parsing and has no false negatives.
    """
    substrings = (word, r"\u006", r"\u007")
    return expr(
        " OR ".join(
            f"contains(string({column}), r'{substring}')" for substring in substrings
        )
    )


def with_corrupt_record_field(schema: StructType) -> StructType:
    """Return `schema` extended with the `CORRUPT_RECORD_COLUMN` field."""
    return extend(schema, **{CORRUPT_RECORD_COLUMN: StringType()})


def parse_json_object(text: Column | str, schema: StructType) -> Column:
    """Parse JSON into a struct matching `schema`. Extract its fields with `typed_field_exprs`.

    Spark returns partial results for some malformed JSON, just as it does for a type mismatch.
    A corrupt record must therefore pass `is_json_object` before its fields can be trusted.
    """
    return from_json(text, schema, READ_OPTIONS)


def is_quoted(struct_col: str, field_name: str, json_col: str) -> str:
    """Build a SQL predicate for whether a numeric field of `struct_col` was quoted in `json_col`.

    Spark rejects every quoted number except "NaN" and "Infinity", so the raw JSON is searched only
    for the rare non-finite value.
    """
    not_finite = f"(abs({struct_col}.{field_name}) >= double('Infinity')) IS TRUE"
    return rf"""({not_finite} AND {json_col} RLIKE r'"{field_name}"\s*:\s*"[+-]?(NaN|Infinity|INF)"')"""


def typed_field_exprs(struct_col: str, json_col: str, schema: StructType) -> list[str]:
    """Build a SQL select expression for each field of `struct_col`, parsed from `json_col`."""
    return [
        (
            f"IF({is_quoted(struct_col, field.name, json_col)}, NULL, {struct_col}.{field.name}) AS {field.name}"
            if field.dataType == DoubleType()
            else f"{struct_col}.{field.name}"
        )
        for field in schema
    ]


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is a single complete JSON object. Never returns null."""
    parsed = parse_json_object(text, with_corrupt_record_field(StructType()))
    return parsed.eqNullSafe(
        struct(lit(None).cast("string").alias(CORRUPT_RECORD_COLUMN))
    )


def field_names(text: Column | str) -> Column:
    """Return the distinct top-level keys of a JSON object, or null if the text is not an object."""
    return array_distinct(
        map_keys(from_json(text, "map<string, string>", READ_OPTIONS))
    )


def to_json_object(schema: StructType) -> Column:
    """Serialize the columns of `schema` to JSON. NaN and infinity, invalid in JSON, become null."""
    values = [
        (
            when(is_finite(field.name), col(field.name)).alias(field.name)
            if field.dataType == DoubleType()
            else field.name
        )
        for field in schema
    ]
    return to_json(struct(*values), {"ignoreNullFields": "false"})
