import random
from collections import Counter
from itertools import cycle

import pytest

from slotwise.llm.mixing import (
    assign_cyclic_weights,
    apply_mix_plan,
    plan_mix,
    run_source_mix,
)
from tests.llm import corpus
from tests.support import to_multiset


def compute_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_valid_plan(plan, rows):
    sizes = Counter()
    sampled_words = Counter()
    partial_doc_counts = Counter()
    for _, text, source in rows:
        sizes[source] += len(corpus.split_words(text))
    targets = compute_redistributed_targets(sizes)
    assert to_multiset((row.doc_id, row.size) for row in plan) == to_multiset(
        (doc_id, len(corpus.split_words(text))) for doc_id, text, _ in rows
    )
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
        partial_doc_counts[row.source] += row.taken % max(row.size, 1) > 0
    assert all(
        abs(sampled_words[source] - targets[source]) <= 0.5 + 1e-6 for source in sizes
    )
    assert max(partial_doc_counts.values()) == 1


def make_imbalanced_rows():
    rng = random.Random(6)
    source_names = ["a", "B", "c", "é", "🙂", "Ａ", "", None]
    sources = rng.choices(source_names, [40, 9, 30, 2, 9, 20, 1, 30], k=600)
    rows = [
        (n, corpus.generate_text(rng, rng.randint(1, 60)), source)
        for n, source in enumerate(sources)
    ]
    edge_case_rows = [
        (doc_id, text, "odd") for doc_id, text in corpus.make_edge_case_rows()[:-1]
    ]
    duplicate_rows = [(7, "the same row of seven words again", "bb")] * 900
    return rows + edge_case_rows + [(1, None, "wordless")] + duplicate_rows


def test_plan_meets_budgets_regardless_of_row_order(spark):
    def collect_plan(rows, num_partitions, **options):
        docs = corpus.documents(spark, rows, num_partitions)
        return plan_mix(docs, assign_cyclic_weights(docs), **options).collect()

    result = collect_plan(make_imbalanced_rows(), 1)
    assert_valid_plan(result, make_imbalanced_rows())
    assert to_multiset(result) == to_multiset(
        collect_plan(make_imbalanced_rows()[::-1], 5)
    )
    assert to_multiset(result) != to_multiset(
        collect_plan(make_imbalanced_rows(), 1, seed=1)
    )


def test_mix_word_counts_match_plan(spark):
    docs = corpus.with_clashing_columns(
        corpus.documents(spark, make_imbalanced_rows() + corpus.make_edge_case_rows())
    )
    plan = plan_mix(docs, assign_cyclic_weights(docs))
    mix = apply_mix_plan(plan)
    planned_words = Counter()
    actual_words = Counter()
    original_texts = {}
    for row in plan.collect():
        planned_words[row.doc_id, row.source] += row.taken
        original_texts.setdefault(row.doc_id, set()).add(row.text or "")
    for row in mix.collect():
        actual_words[row.doc_id, row.source] += len(corpus.split_words(row.text))
        assert row.epoch in (0, 1)
        assert any(text.startswith(row.text) for text in original_texts[row.doc_id])
    assert actual_words == planned_words
    corpus.assert_preserves_columns(mix, "size", "taken", "epoch")


def test_skips_zero_or_missing_weights_and_respects_max_epochs(spark):
    docs = corpus.documents(spark, [(n, "two words", "abc"[n % 3]) for n in range(30)])
    weights = spark.createDataFrame(
        [("a", 1), ("b", 0), ("z", 9)], "source string, weight int"
    )
    plan = plan_mix(docs, weights, total_share=5, max_epochs=3.25)
    assert dict(plan.groupBy("source").sum("taken").collect()) == {
        "a": 65,
        "b": 0,
        "c": 0,
    }


def test_empty_table(spark):
    docs = corpus.documents(spark, [])
    assert apply_mix_plan(plan_mix(docs, assign_cyclic_weights(docs))).collect() == []


def test_sample_tables(spark, sample_dir):
    rows = corpus.read_sample_rows(sample_dir, columns=("doc_id", "text", "source"))
    assert_valid_plan(run_source_mix(spark, sample_dir).collect(), rows)
