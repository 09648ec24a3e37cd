"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re
import string
from functools import cache

import pytest

from slotwise.llm.guess_cost import GuessModel, character_bits
from slotwise.llm.secret_scans import (
    COMMON_PASSWORDS,
    get_common_words,
    find_secrets,
    run_secret_scan,
    scan_secrets,
)
from tests.llm import corpus
from tests.support import to_multiset

MODEL = GuessModel([*COMMON_PASSWORDS, "summer", "correct", "horse"])
RANDOM_VALUE = "Zq8#vLw2pX$m9TkR"

SECRET_KEY_PATTERN = "(?i:password|passwd|secret|token|api_?key)"
SECRET_FORMATS = (
    (
        "assign",
        SECRET_KEY_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 16),
    ("hex", "([0-9a-f]+)", 32),
)


def find_format_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in SECRET_FORMATS
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("P@ssw0rd", "word"),
        ("CorrectHorse1987", "word word date"),
        ("24.12.1999", "date"),
        ("zxcvfr43", "walk"),
        ("mnopqrstu", "walk"),
        ("x7Qx7Qx7Qx7Q", "repeat"),
        ("summerZ#8mqwerty", "word brute_force walk"),
        ("", ""),
    ],
)
def test_segmentation(value, patterns):
    segments = MODEL.segment(value)
    assert [segment.pattern for segment in segments] == patterns.split()
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


def test_segmentation_minimizes_cost():
    rng = random.Random(4)
    for _ in range(300):
        value = "".join(rng.choices("admin 2011 03 asd f aa T3st # İ".split(), k=5))
        matches = list(MODEL.matches(value))

        @cache
        def enumerate_costs(start):
            if start == len(value):
                return {0}
            steps = [(m.end, m.bits) for m in matches if m.start == start]
            steps.append((start + 1, character_bits(value[start])))
            return {
                bits + suffix_bits
                for end, bits in steps
                for suffix_bits in enumerate_costs(end)
            }

        assert MODEL.bits(value) == pytest.approx(min(enumerate_costs(0)))


@pytest.mark.parametrize(
    "context",
    [
        "db_pwd: {}",
        "My password is {}.",
        "tool --passphrase '{}' --verbose",
        "Authorization: Bearer {}",
        "<privateKey>{}</privateKey>",
        "postgres://app:{}@db.example.com/main",
    ],
)
def test_reports_hard_to_guess_values_and_ignores_placeholders(context):
    text = context.format(RANDOM_VALUE)
    [(kind, start, end, _, _)] = find_secrets(text, MODEL, 40)
    assert (kind, text[start:end]) == ("hard_to_guess", RANDOM_VALUE)
    for placeholder in (
        "xxxxxxxxxxxxxxxx",
        "YourPasswordHere",
        "qwertyuiop123456",
        "${DB_VAULT_QZX}",
    ):
        assert find_secrets(context.format(placeholder), MODEL, 40) == []


@pytest.mark.parametrize("lead", ["passphrase: ", "My password is ", "tool --secret "])
@pytest.mark.parametrize("quote", "\"'`")
def test_quoted_value_extends_to_closing_quote(lead, quote):
    def extract_values(suffix):
        text = lead + quote + suffix
        return [
            text[start:end] for _, start, end, _, _ in find_secrets(text, MODEL, 40)
        ]

    for value in (
        "k9 Tq7#vLw2 pX$m9TkR",
        f"{RANDOM_VALUE} x.",
        f"k9\\{quote} Tq7\nvLw2",
    ):
        assert extract_values(f"{value}{quote} and {quote}more{quote}") == [value]
    assert extract_values(f"{RANDOM_VALUE} is never closed, {quote}this{quote} is") == [
        RANDOM_VALUE
    ]
    assert extract_values(f"your password here{quote}") == []
    assert extract_values(f" + stored_value + {quote}!{quote}") == []


def test_reports_random_eight_character_values(spark):
    rng = random.Random(6)
    alphabet = string.ascii_letters + string.digits
    values = ["xK9mQ2vL", *("".join(rng.choices(alphabet, k=8)) for _ in range(200))]
    docs = corpus.documents(
        spark, [(n, f"pwd={value}") for n, value in enumerate(values)]
    )
    actual = [
        [secret[:3] for secret in row.secrets]
        for row in scan_secrets(docs, []).collect()
    ]
    assert actual == [[("hard_to_guess", 4, 12)]] * len(values)


def test_format_detection_matches_reference_patterns(spark):
    rng = random.Random(5)
    fragments = (
        "token",
        "PASSWD",
        "Api_Key",
        "apikey",
        "ſecret",
        "toKen",
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
        "🙂",
        "é",
        "abc",
        "0123456789abcdef",
        "AKIA",
        "ABCD1234",
        "+/_.-",
        "token=token = ",
    )
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(300)]
    rows = [
        *enumerate(texts),
        *corpus.make_edge_case_rows(),
        (1, "token=" + rng.randbytes(40_000).hex()),
    ]
    result = scan_secrets(corpus.with_clashing_columns(corpus.documents(spark, rows)))
    actual = [
        (
            row.doc_id,
            tuple(
                secret[:3] for secret in row.secrets if secret.kind != "hard_to_guess"
            ),
        )
        for row in result.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, find_format_spans(text)) for doc_id, text in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    corpus.assert_preserves_columns(result, "secrets")


def test_assignment_span_includes_key_but_only_value_is_scored():
    [(kind, start, end, bits, _)] = find_secrets(
        '🙂 Token = "xK9mQ2vL" secret=abc', MODEL, 40
    )
    assert (kind, start, end) == ("assign", 2, 19)
    assert bits == pytest.approx(MODEL.bits("xK9mQ2vL"))


def test_ignores_common_corpus_words(spark):
    docs = corpus.documents(
        spark, [(1, "pwd: Unvergleichbar"), (2, "unvergleichbar, b a")]
    )
    assert get_common_words(docs) == ["unvergleichbar", "pwd"]
    assert scan_secrets(docs).filter("size(secrets) > 0").count() == 0
    assert scan_secrets(docs, words=[]).filter("size(secrets) > 0").count() == 1


def test_empty_table(spark):
    assert scan_secrets(corpus.documents(spark, [])).collect() == []


def test_sample_tables(spark, sample_dir):
    def build_expected_row(doc_id, text):
        spans = find_format_spans(text)
        kinds = [kind for kind, _, _ in spans]
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = map(kinds.count, ("assign", "access", "hex"))
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    result = run_secret_scan(spark, sample_dir)
    assert to_multiset(result.select(result.columns[:6])) == to_multiset(
        build_expected_row(*row) for row in corpus.read_sample_rows(sample_dir)
    )
