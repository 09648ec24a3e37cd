"""Detect credentials in text.

Three formats are always reported: an assignment to a well-known key, an access key ID and a long
hex string. Other values in a credential context are reported if they are too hard to guess to be a
placeholder or prose. The guessing model uses the corpus's most common words, so ordinary words
after "password:" have a low guess cost regardless of language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    arrow_udf,
    col,
    concat_ws,
    count,
    desc,
    explode,
    length,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    transform,
)

from slotwise.llm.documents import null_to_empty, read_documents
from slotwise.llm.guess_cost import GuessModel
from slotwise.session import register_pickle_by_value
from slotwise.sources.scratch import interim_tables

register_pickle_by_value(__name__)

# Each entry is (secret kind, minimum value length, regex that captures the value).
SECRET_FORMATS = (
    (
        "assign",
        8,
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
    ),
    ("access", 16, r"(AKIA[A-Z0-9]+)"),
    ("hex", 32, r"([0-9a-f]{32,})"),
)
FORMAT_KINDS = tuple(kind for kind, _, _ in SECRET_FORMATS)
HARD_TO_GUESS = "hard_to_guess"

_KEY_PATTERN = (
    r"(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|key|credentials?|auth)"
)
_VALUE_PATTERN = r"""["'`]?([^\s"'`]*[^\s"'`.,;:)\]}>])"""

# Match a value up to its closing quote. A quote followed by a word starts another string.
_QUOTED_VALUE_PATTERNS = [rf"{q}((?:[^{q}\\]|\\[\s\S])+){q}\B" for q in "\"'`"]

# Prefixes that precede a credential in config files, prose, command lines and HTTP headers.
_PREFIX_PATTERNS = (
    rf"""{_KEY_PATTERN}["']?[ \t]*(?:=>|:=|[:=])[ \t]*""",
    r"(?i:pass(?:word|phrase|code)|secret|token|api key) (?:is|was):? ",
    rf"-{_KEY_PATTERN} +",
    r"(?i:bearer|authorization: basic) +",
)

# Credential contexts: after one of the prefixes, in markup and in URLs.
CONTEXT_PATTERNS = (
    *(
        prefix + value
        for prefix in _PREFIX_PATTERNS
        for value in (_VALUE_PATTERN, *_QUOTED_VALUE_PATTERNS)
    ),
    rf"{_KEY_PATTERN}>([^\s<>]+)</",
    r"://[^\s:/@]+:([^\s/@]+)@",
)

# Passwords and placeholders that an attacker would try before any word from the corpus.
COMMON_PASSWORDS = (
    "password",
    "123456",
    "admin",
    "changeme",
    "secret",
    "example",
    "test",
    "your",
    "here",
    "token",
    "key",
    "api",
    "letmein",
    "welcome",
    "default",
    "root",
    "user",
    "guest",
    "dummy",
    "sample",
    "placeholder",
    "redacted",
    "none",
    "null",
    "true",
    "false",
    "iloveyou",
    "monkey",
    "dragon",
)

# Template variables, code lookups, paths and URLs reference a secret rather than contain one.
_INDIRECTION_PATTERN = re.compile(
    r"\$[{(]|\$[A-Z_]+$|\{\{|<|[A-Za-z_.]+[(\[]|[~.]?/\w+/|[a-z]+://"
)

# In code such as print("token: " + token + "!"), the quote after the key closes a string literal.
_AFTER_STRING_PATTERN = re.compile(r"\s*[+,;%)]+\s")

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "guess_bits": pa.float64(),
        "patterns": pa.string(),
    }
)
_SPANS_DDL = "array<struct<kind string, start long, end long, guess_bits double, patterns string>>"


def get_common_words(docs: DataFrame, size: int = 50_000) -> list[str]:
    """Return the ``size`` most frequent words of 2 to 24 letters, with ties in lexical order."""
    words = docs.select(
        explode(regexp_extract_all("text", lit(r"\p{L}+"), 0)).alias("word")
    )
    words = words.filter(length("word").between(2, 24))
    with interim_tables(docs.sparkSession) as materialize:
        counts = materialize(words.groupBy(lower("word").alias("word")).count())
        # Derive a minimum count from a histogram so tasks only send words that can qualify.
        histogram = counts.groupBy("count").agg(count("*").alias("words"))
        n_more_frequent = F.sum("words").over(Window.orderBy(desc("count"))) - col(
            "words"
        )
        top_bins = histogram.withColumn("above", n_more_frequent).filter(
            col("above") < size
        )
        candidates = counts.filter(
            col("count") >= top_bins.agg(F.min("count")).first()[0]
        )
        return [
            row.word
            for row in candidates.orderBy(desc("count"), "word").limit(size).collect()
        ]


def scan_secrets(
    docs: DataFrame, words: Sequence[str] | None = None, min_bits: float = 40.0
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``, ``guess_bits``, ``patterns``).

    Positions are zero-based code point offsets, end exclusive. The array is sorted by start, then
    by kind in ``SECRET_FORMATS`` order; spans of different kinds may overlap. A value in a
    credential context that no format covers is reported as ``hard_to_guess`` if its guess cost is
    at least ``min_bits``. Quoted values end at the closing quote, others at the first whitespace.
    ``patterns`` lists the parts of each secret's lowest-cost segmentation. A format's span covers
    the full match, so an assignment's span starts at its key; only the value is scored.

    ``words`` is the attacker's dictionary, most likely first, and defaults to
    ``get_common_words(docs)``. Full texts are scanned row by row without a shuffle. A null or empty
    text has no secrets.
    """
    words = get_common_words(docs) if words is None else words
    dictionary = docs.sparkSession.sparkContext.broadcast([*COMMON_PASSWORDS, *words])
    prefilter_pattern = "|".join(
        [*(pattern for _, _, pattern in SECRET_FORMATS), *CONTEXT_PATTERNS]
    )

    @arrow_udf(_SPANS_DDL)
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = GuessModel(dictionary.value)
        for texts in batches:
            # Prefilter with Arrow's linear-time regex engine so Python scans only a few texts.
            candidate_mask = pc.match_substring_regex(
                texts, prefilter_pattern
            ).to_pylist()
            findings = [
                find_secrets(text.as_py(), model, min_bits) if is_candidate else []
                for text, is_candidate in zip(texts, candidate_mask)
            ]
            yield pa.array(findings, pa.list_(_SPAN_TYPE))

    return docs.withColumn("secrets", scan_batches(null_to_empty("text")))


def find_secrets(text: str, model: GuessModel, min_bits: float) -> list[tuple]:
    """Return the secrets in a single text, in the format described by ``scan_secrets``."""

    def find_spans(pattern: str) -> list[tuple[int, int]]:
        return [match.span(1) for match in re.finditer(pattern, text, re.ASCII)]

    def score_secret(kind: str, start: int, end: int, value: str) -> tuple:
        parts = model.segment(value)
        return (
            kind,
            start,
            end,
            sum(p.bits for p in parts),
            "+".join(p.pattern for p in parts),
        )

    format_findings = []
    covered = bytearray(len(text))
    for kind, min_length, pattern in SECRET_FORMATS:
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(1)
            if end - start >= min_length:
                format_findings.append(score_secret(kind, *match.span(), match[1]))
                covered[start:end] = b"\1" * (end - start)
    # If several values start at the same offset, report the longest.
    context_findings = {}
    for start, end in sorted(
        {span for pattern in CONTEXT_PATTERNS for span in find_spans(pattern)}
    ):
        is_code = any(
            regex.match(text, start, end)
            for regex in (_INDIRECTION_PATTERN, _AFTER_STRING_PATTERN)
        )
        if 0 in covered[start:end] and not is_code:
            _, _, _, bits, _ = secret = score_secret(
                HARD_TO_GUESS, start, end, text[start:end]
            )
            if bits >= min_bits:
                context_findings[start] = secret
    return sorted(
        [*format_findings, *context_findings.values()], key=lambda secret: secret[1]
    )


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's secrets: counts by kind, spans and the minimum guess cost."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in FORMAT_KINDS
        ),
        sha2(format_spans(filter_by_kind(*FORMAT_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        F.size(filter_by_kind(HARD_TO_GUESS)).cast("long").alias("n_hard_to_guess"),
        array_min("secrets.guess_bits").alias("min_guess_bits"),
    )
