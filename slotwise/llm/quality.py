"""Quality filtering: remove lines that fail a rule, then reject documents that lose too much text.

All checks are built-in per-row expressions, so there is no shuffle. Duplicates are detected by
sorting a document's lines or word n-grams, which is O(n log n) even for very long texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from slotwise.llm.documents import (
    NOT_SPACE,
    WORD_PATTERN,
    compute_once,
    null_to_empty,
    pack_rows,
    read_documents,
    unpack_rows,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
LINE_FAULTS = ("navigation", "boilerplate", "punctuation")

# Menu and pagination labels.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "read more",
    "log in",
    "login",
    "sign in",
    "sign up",
    "contact us",
    "about us",
    "share this",
    "click here",
)

# Phrases from consent banners, footers and placeholder pages. Licence notices are excluded
# because they state how the text may be used.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use of cookies",
    "use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "lorem ipsum",
    "subscribe to our newsletter",
)

_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？؟۔।]|:\s*$"""
# Both patterns start with a single character class, so most positions fail after one check.
_NOISE_PATTERN = r"[#*$%&|<>!?](?:(?<![!?])|(?=[!?])|(?<=[!?]{2}))"
_MENU_SEPARATOR_PATTERN = r"[|>»›·•/](?<=\s.)(?!\S)"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line-level and document-level quality checks."""

    # A line is a menu if it has two or more separators and at most this many characters for each.
    menu_entry_chars: int = 30
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    # Longer lines are treated as prose even if they contain a boilerplate phrase.
    boilerplate_chars: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    # Maximum percentage of a line's characters that may be symbols or runs of ! and ?.
    max_noise_percent: int = 10
    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    max_lost_percent: int = 30


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the cleaned text, the filter result and the underlying quality metrics.

    A line is removed under the first rule it matches; blank lines are preserved.

    * ``navigation``: it is a menu, a breadcrumb trail or a standalone label.
    * ``boilerplate``: it duplicates an earlier line, or is short and has a boilerplate phrase.
    * ``punctuation``: it has no sentence-ending punctuation, or has too many symbols.

    ``clean_text`` holds the remaining lines, ``n_<fault>_lines`` count the removed lines and
    ``lost_share`` is the fraction of characters removed. ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words in duplicate n-grams) are computed
    on the original text. ``base_failed`` flags too few words or too many repeated words. A document
    is ``kept`` unless that flag is set or too much of its text is removed.

    A null or empty text has zero counts and is rejected. Each row is evaluated independently.
    """
    rows = compute_once(pack_rows(docs), text=null_to_empty("row.text"))
    rows = _with_line_faults(_with_word_counts(rows, rules.window_words), rules)

    def filter_lines(predicate: Callable[[Column], Column]) -> Column:
        return F.filter("lines", predicate)["text"]

    def count_lines(fault: str) -> Column:
        return size(filter_lines(lambda line: line.fault == fault)).cast("long")

    removed_lines = filter_lines(lambda line: line.fault.isNotNull())
    rows = compute_once(
        rows,
        lost_chars=length(array_join(removed_lines, "")).cast("long"),
        line_chars=(length("text") - size("lines") + 1).cast("long"),
        base_failed=(col("n_words") < rules.min_words)
        | (100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")),
    )
    within_loss_limit = 100 * col("lost_chars") <= rules.max_lost_percent * col(
        "line_chars"
    )
    return unpack_rows(
        rows,
        "n_words",
        "word_chars",
        n_symbols=regexp_count("text", lit(SYMBOL_PATTERN)).cast("long"),
        n_dup_lines=size(filter_lines(lambda line: line.repeated)).cast("long"),
        n_repeat_words=col("n_repeat_words"),
        base_failed=col("base_failed"),
        kept=~col("base_failed") & within_loss_limit,
        **{f"n_{fault}_lines": count_lines(fault) for fault in LINE_FAULTS},
        lost_share=expr("lost_chars / greatest(line_chars, 1)"),
        clean_text=array_join(filter_lines(lambda line: line.fault.isNull()), "\n"),
    )


def _with_word_counts(rows: DataFrame, ngram_size: int) -> DataFrame:
    """Add ``n_words``, ``word_chars`` and ``n_repeat_words``."""
    rows = compute_once(rows, words=regexp_extract_all("text", lit(WORD_PATTERN), 0))
    words = col("words")

    def get_ngram(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(ngram_size)]

    # Sorting integers is much faster than sorting strings, so prefilter the n-grams by hash.
    def encode_ngram(_: Column, pos: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(pos)).cast("long"), 32) + pos

    def decode_ngram(encoded: Column) -> Column:
        pos = encoded.bitwiseAND(2**31 - 1).cast("int")
        return struct(concat_ws(" ", *get_ngram(pos)).alias("text"), pos.alias("at"))

    placeholders = array_repeat(lit(0), size(words) - ngram_size + 1)
    rows = compute_once(rows, hashes=sort_array(transform(placeholders, encode_ngram)))
    candidates = _find_adjacent_duplicates(
        "hashes", lambda encoded: shiftright(encoded, 32)
    )
    rows = compute_once(rows, windows=sort_array(transform(candidates, decode_ngram)))
    duplicates = _find_adjacent_duplicates("windows", lambda candidate: candidate.text)
    rows = compute_once(rows, starts=sort_array(duplicates["at"]))
    # Count only words not covered by the next n-gram; `least` ignores the null for the last one.
    word_counts = transform(
        "starts", lambda start, i: least(get("starts", i + 1) - start, lit(ngram_size))
    )
    return compute_once(
        rows,
        n_words=size(words).cast("long"),
        word_chars=length(array_join(words, "")).cast("long"),
        n_repeat_words=aggregate(word_counts, lit(0), lambda acc, n: acc + n).cast(
            "long"
        ),
    )


def _with_line_faults(rows: DataFrame, rules: QualityRules) -> DataFrame:
    """Add ``lines``, with each line's ``text``, ``repeated`` flag and ``fault`` (null if none)."""
    rows = compute_once(rows, by_text=_sort_with_positions(split("text", "\n")))

    def annotate_line(line: Column, i: Column) -> Column:
        is_nonblank = line.text.rlike(NOT_SPACE)
        is_duplicate = line.text.eqNullSafe(get("by_text", i - 1).text)
        return struct(
            line.position.alias("position"),
            line.text.alias("text"),
            (is_duplicate & is_nonblank).alias("repeated"),
            when(
                is_nonblank, _classify_line_fault(line.text, is_duplicate, rules)
            ).alias("fault"),
        )

    return compute_once(rows, lines=sort_array(transform("by_text", annotate_line)))


def _classify_line_fault(
    line: Column, is_duplicate: Column, rules: QualityRules
) -> Column:
    n_chars = length(line).cast("long")
    n_separators = regexp_count(line, lit(_MENU_SEPARATOR_PATTERN))
    is_menu = n_separators >= greatest(n_chars / rules.menu_entry_chars, lit(2))
    is_nav_label = line.rlike(
        rf"(?i)^\W*+{_build_phrase_pattern(rules.navigation_labels)}\W*+$"
    )
    has_phrase = line.rlike(f"(?i){_build_phrase_pattern(rules.boilerplate_phrases)}")
    is_boilerplate = (n_chars <= rules.boilerplate_chars) & has_phrase
    is_noisy = (
        regexp_count(line, lit(_NOISE_PATTERN))
        > n_chars * rules.max_noise_percent / 100
    )
    return (
        when(is_menu | is_nav_label, "navigation")
        .when(is_duplicate | is_boilerplate, "boilerplate")
        .when(~line.rlike(_SENTENCE_END_PATTERN) | is_noisy, "punctuation")
    )


def _find_adjacent_duplicates(
    sorted_col: str, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array whose ``key`` matches an adjacent element's."""

    def has_duplicate(item: Column, i: Column) -> Column:
        prev_key = key(get(sorted_col, i - 1))
        next_key = key(get(sorted_col, i + 1))
        return (key(item) == prev_key) | (key(item) == next_key)

    return F.filter(sorted_col, has_duplicate)


def _sort_with_positions(texts: Column) -> Column:
    """Return (``text``, ``position``) structs, sorted so that duplicate texts are adjacent."""
    return sort_array(
        transform(
            texts, lambda text, pos: struct(text.alias("text"), pos.alias("position"))
        )
    )


def _build_phrase_pattern(phrases: Iterable[str]) -> str:
    """Build a regex matching any of the phrases, or one that never matches if there are none."""
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def run_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, duplicate and removed-line counts, and whether it is kept."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return clean_documents(docs).drop("text", "clean_text")
