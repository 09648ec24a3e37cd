"""Normalization helpers for free-text input."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnull,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    str_to_map,
    translate,
    trim,
    try_element_at,
)

# Unicode blocks containing the accented Latin, Greek and Cyrillic letters.
_ACCENTED_BLOCKS = (range(0x00C0, 0x0530), range(0x1E00, 0x2000))


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty. Tabs are preserved."""
    return nullif(trim(text), lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return isnull(trim_to_null(text))


def to_token(text: Column | str, separators: str) -> Column:
    """Trim and lowercase the text, replacing each character in ``separators`` with an underscore."""
    token = trim(text)
    for separator in separators:
        token = replace(token, lit(separator), lit("_"))
    return lower(token)


def canonicalize(
    token: Column, synonyms: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Map ``token`` to its canonical value using ``synonyms``, falling back to ``default``."""
    pairs = ";".join(
        f"{alias}={value}" for value, aliases in synonyms.items() for alias in aliases
    )
    lookup = str_to_map(lit(pairs), lit(";"), lit("="))
    return coalesce(try_element_at(lookup, token), lit(default))


def sql_text(value: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def fold(text: Column | str) -> Column:
    """Build a case- and accent-insensitive comparison key.

    Spark's accent-insensitive collations are too permissive: they also ignore control
    characters and treat a no-break space as a regular space.
    """
    accented, unaccented = _build_accent_mapping()
    return regexp_replace(translate(lower(text), accented, unaccented), r"\p{Mn}", "")


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return the accented lowercase letters and their base letters as two aligned strings."""
    base_by_letter = {}
    for letter in (chr(codepoint) for block in _ACCENTED_BLOCKS for codepoint in block):
        base, *marks = unicodedata.normalize("NFD", letter.casefold())
        if (
            letter.islower()
            and base != letter
            and all(map(unicodedata.combining, marks))
        ):
            base_by_letter[letter] = base
    return "".join(base_by_letter), "".join(base_by_letter.values())
