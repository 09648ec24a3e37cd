import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotwise.llm.repeated_spans import remove_repeats, run_repeated_spans
from slotwise.llm.suffix_index import (
    burrows_wheeler_transform,
    build_lcp_array,
    build_suffix_array,
)
from tests.llm import corpus
from tests.support import to_multiset


def brute_force(rows, length):
    """Yield (doc_id, removed spans, remaining bytes) by counting every window of `length` bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def hash_windows(text):
        return (
            hash(text[offset : offset + length])
            for offset in range(len(text) - length + 1)
        )

    hash_counts = Counter(
        window_hash for _, text in texts for window_hash in hash_windows(text)
    )
    for doc_id, text in texts:
        repeat_mask = bytearray(len(text))
        for offset, window_hash in enumerate(hash_windows(text)):
            if hash_counts[window_hash] > 1:
                repeat_mask[offset : offset + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", repeat_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )


def outcome(result):
    return to_multiset(
        (row.doc_id, tuple(row.removed), bytes(row.kept_bytes))
        for row in result.collect()
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 1, 1, 255]), max_size=120), st.integers(1, 40))
def test_bounded_suffix_and_lcp_arrays_match_brute_force(values, limit):
    text = np.array(values, np.uint8)
    content = bytes(values)
    suffix_array = build_suffix_array(text, limit)
    prefixes = [content[start : start + limit] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text) + 1)) and prefixes == sorted(
        prefixes
    )
    expected = [0] + [len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert (
        build_lcp_array(burrows_wheeler_transform(text, suffix_array), limit).tolist()
        == expected
    )


def test_removes_injected_repeats_and_handles_edge_cases(spark):
    rng = random.Random(13)
    at_threshold = rng.randbytes(100).hex()
    below_threshold = rng.randbytes(100).hex()[1:]
    long_text = corpus.generate_text(rng, 40_000)
    texts = [
        *(
            f"{marker * 5}{passage}{marker}"
            for passage in (at_threshold, below_threshold)
            for marker in "XY"
        ),
        at_threshold,
        "a" * 200,
        "b" * 201,
        "tick tock " * 20_000,
        (corpus.generate_text(rng, 50) + "|") * 2,
        long_text,
        # Duplicate a span that crosses the first chunk boundary of the long text.
        long_text.encode()[130_900:131_300].decode(errors="ignore"),
        *(letter + "ü" * 40 + below_threshold[::-1] + letter for letter in "éĩè"),
    ]
    rows = [*enumerate(texts), *corpus.make_edge_case_rows()]
    result = remove_repeats(corpus.with_clashing_columns(corpus.documents(spark, rows)))
    assert outcome(result) == to_multiset(brute_force(rows, 200))
    for row in result.collect():
        assert row.kept_text == row.kept_bytes.decode(errors="replace")
    corpus.assert_preserves_columns(result, "removed")


@pytest.mark.parametrize("length", [8, 33, 200])
def test_splits_skewed_anchors_without_missing_repeats(spark, length):
    rng = random.Random(length)
    shared_text = rng.randbytes(length).hex()[: length - 5]

    def generate_context():
        return "".join(rng.choices("xyz", k=rng.randrange(60)))

    rows = [
        (n, generate_context() + shared_text + generate_context()) for n in range(400)
    ]
    result = remove_repeats(corpus.documents(spark, rows), length, shard_bytes=2000)
    assert outcome(result) == to_multiset(brute_force(rows, length))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_input_without_indexable_text(spark, rows):
    assert outcome(remove_repeats(corpus.documents(spark, rows))) == to_multiset(
        brute_force(rows, 200)
    )


def test_sample_tables(spark, sample_dir):
    def build_expected_row(doc_id, spans, kept_bytes):
        n_removed = sum(end - start for start, end in spans)
        return (
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )

    expected = brute_force(corpus.read_sample_rows(sample_dir), 200)
    assert to_multiset(run_repeated_spans(spark, sample_dir)) == to_multiset(
        build_expected_row(*row) for row in expected
    )
