"""Strict parsing and validation of CSV fields.

Spark's built-in CSV parser and casts are too permissive for validation: they accept stray quotes,
trim numbers, round fees and complete partial dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

from slotwise.functions.arithmetic import as_column
from slotwise.schema import Field, Table

# Matches one RFC 4180 field. Possessive quantifiers avoid backtracking on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'

_INTEGER_PATTERN = "-?[0-9]+"
_FEE_PATTERN = "-?[0-9]{1,6}(?:[.][0-9]{1,2})?"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = " (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Required format for each data type. Matching values must also be valid and in range for the type.
TYPE_PATTERNS = {
    "bigint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "tinyint": _INTEGER_PATTERN,
    "decimal(8,2)": _FEE_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + _TIME_PATTERN,
}

# Stricter formats that always cast safely: numbers too short to overflow, dates valid in any year.
_FAST_PATH_DATE_PATTERN = (
    "[12][0-9]{3}-(?!02-(?:29|30))(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|30)"
)
_FAST_PATH_TYPE_PATTERNS = {
    "bigint": "[0-9]{1,18}",
    "int": "[0-9]{1,9}",
    "tinyint": "[0-9]{1,2}",
    "decimal(8,2)": _FEE_PATTERN,
    "date": _FAST_PATH_DATE_PATTERN,
    "timestamp_ntz": _FAST_PATH_DATE_PATTERN + _TIME_PATTERN,
}


def build_fast_path_pattern(table: Table) -> str:
    """Build a regex for trivially valid lines, with no commas or quotes embedded in a field.

    Most lines match it and can skip splitting and per-field validation.
    """

    def build_field_pattern(field: Field) -> str:
        pattern = _FAST_PATH_TYPE_PATTERNS.get(
            field.type, rf'[^",\r\n]{{1,{field.max_length}}}'
        )
        pattern = pattern if field.required else f"(?:{pattern})?"
        return f'(?:{pattern}|"{pattern}")'

    return rf"\A{','.join(map(build_field_pattern, table.fields))}\z"


def split_fields(line: Column | str) -> Column:
    """Split a line into unquoted, untrimmed fields. Returns null if its quoting is malformed."""
    line = as_column(line)
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    has_valid_quoting = line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
    )
    return when(has_valid_quoting, transform(raw_fields, _unquote))


def find_invalid_positions(fields: str, specs: str) -> Column:
    """Return the positions of non-empty ``fields`` that fail their type or length check.

    ``specs`` names an array with one struct of ``type`` and ``max_length`` per field.
    """
    type_checks_sql = " ".join(
        rf"WHEN '{dtype}' THEN text RLIKE r'\A{pattern}\z' AND try_cast(text AS {dtype}) IS NOT NULL"
        for dtype, pattern in TYPE_PATTERNS.items()
    )
    is_valid_sql = f"CASE {specs}[at].type {type_checks_sql} ELSE length(text) <= {specs}[at].max_length END"
    positions_sql = (
        f"transform({fields}, (text, at) -> if(text = '' OR {is_valid_sql}, -1, at))"
    )
    return expr(f"array_remove({positions_sql}, -1)")


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
