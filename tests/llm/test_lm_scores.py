import random
from collections import Counter
from math import log10

import pytest

from slotwise.llm import lm_scores
from slotwise.llm.lm_scores import run_backoff_scores, score_documents
from tests.llm import corpus


def ngram_counts(text, order):
    words = corpus.split_lowercase_words(text)
    spans = (
        (end - n, end)
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )
    return Counter(tuple(words[start:end]) for start, end in spans)


def brute_force(rows, training=None, order=3):
    counts = Counter()
    for _, text in rows if training is None else training:
        counts.update(ngram_counts(text, order))
    for doc_id, text in rows:
        held_out_counts = ngram_counts(text, order) if training is None else Counter()

        def get_count(ngram):
            return counts[ngram] - held_out_counts[ngram]

        def score(ngram):
            if get_count(ngram):
                return get_count(ngram) / get_count(ngram[:-1])
            return 0.4 * (score(ngram[1:]) if ngram[1:] else 1 / max(get_count(()), 1))

        words = corpus.split_lowercase_words(text)
        ngrams = [
            tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
        ]
        oov_count = sum(not get_count((word,)) for word in words)
        full_order_hits = sum(
            len(ngram) == order and get_count(ngram) > 0 for ngram in ngrams
        )
        yield doc_id, len(words), oov_count, full_order_hits, sum(
            log10(score(ngram)) for ngram in ngrams
        )


def assert_scores(result, expected):
    row_sets = result.collect(), expected
    actual, expected = (sorted(rows, key=lambda row: str(row[:4])) for rows in row_sets)
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row.log10_score for row in actual] == pytest.approx(
        [row[4] for row in expected]
    )
    assert [row.perplexity is None for row in actual] == [
        row[1] == 0 for row in expected
    ]


def make_random_rows(seed):
    rng = random.Random(seed)
    return [
        (n, "The end " + corpus.generate_text(rng, rng.randint(1, 80)))
        for n in range(200)
    ]


def test_score_matches_manual_calculation(spark):
    training_docs = corpus.documents(spark, [(1, "a b c"), (2, "a b d b")])
    row = score_documents(
        corpus.documents(spark, [(7, "A b c b d z")]), training_docs
    ).first()
    scores = [2 / 7, 2 / 2, 1 / 2, 0.4**2 * 3 / 7, 0.4 * 1 / 3, 0.4**3 / 7]
    assert row[:4] == (7, 6, 1, 1)
    assert row.perplexity == pytest.approx(10 ** (-sum(map(log10, scores)) / 6))


@pytest.mark.parametrize("order", [1, 3, 5])
def test_leave_one_out_scores_match_brute_force(spark, order):
    rows = make_random_rows(15) + corpus.make_edge_case_rows()
    docs = corpus.with_clashing_columns(corpus.documents(spark, rows))
    result = score_documents(docs, order=order, block_bytes=5000, partition_ngrams=9000)
    assert_scores(result, brute_force(rows, order=order))


@pytest.mark.parametrize(
    "training", [make_random_rows(16) + corpus.make_edge_case_rows(), []]
)
def test_scores_with_separate_training_corpus(spark, training):
    docs = corpus.documents(spark, make_random_rows(17))
    training_docs = corpus.documents(spark, training)
    result = score_documents(
        docs, training_docs, block_bytes=9000, partition_ngrams=20_000, waves=2
    )
    assert_scores(result, brute_force(make_random_rows(17), training))


@pytest.mark.parametrize("team_size, training", [(5, None), (12, make_random_rows(19))])
def test_fan_in_per_task_is_bounded(spark, monkeypatch, team_size, training):
    original_count_table = lm_scores._count_table

    def count_table_with_limit(requests):
        if len(requests) > 3 * team_size:
            raise MemoryError(f"{len(requests)} rows in one count table")
        return original_count_table(requests)

    monkeypatch.setattr(lm_scores, "_count_table", count_table_with_limit)
    rows = make_random_rows(18) + corpus.make_edge_case_rows()[:-1]
    training_docs = training and corpus.documents(spark, training)
    options = {
        "block_bytes": 500,
        "partition_ngrams": 700,
        "waves": 2,
        "team_size": team_size,
    }
    result = score_documents(corpus.documents(spark, rows), training_docs, **options)
    assert_scores(result, brute_force(rows, training))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")], [(1, "all alone")]])
def test_handles_empty_blank_and_single_document_inputs(spark, rows):
    assert_scores(score_documents(corpus.documents(spark, rows)), brute_force(rows))


def test_sample_tables(spark, sample_dir):
    expected = brute_force(corpus.read_sample_rows(sample_dir))
    assert_scores(run_backoff_scores(spark, sample_dir), expected)
