import random
from collections import Counter

import pytest

import corpus_pipeline
from slotwise.sources.scratch import stage
from tests.llm import corpus

RNG = random.Random(21)
BENCHMARK_TEXT = corpus.generate_text(RNG, 30)
CLEAN_ROWS = [(n, corpus.generate_text(RNG, 150), f"site{n % 3}") for n in range(60)]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark = spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def compute_stage_results(spark, docs, data_dir):
    results = []
    for _, transform in corpus_pipeline.STAGES:
        results.append(docs := stage(transform(spark, docs, data_dir)))
    return results


def test_each_stage_produces_expected_output(spark, data_dir):
    # Synthetic cases: low-quality text, a navigation line above a valid article,
    # an exact duplicate, a near duplicate and benchmark contamination.
    article = corpus.generate_text(RNG, 90)
    injected_rows = [
        (100, "!! ".join(corpus.generate_words(RNG, 50)), "site0"),
        (101, f"Home | News | Sport\n{article}", "site0"),
        (102, CLEAN_ROWS[0][1], "site1"),
        (103, corpus.replace_random_words(RNG, CLEAN_ROWS[1][1], 1), "site1"),
        (104, f"{corpus.generate_text(RNG, 90)} {BENCHMARK_TEXT}", "site2"),
    ]
    docs = corpus.documents(spark, CLEAN_ROWS + injected_rows)
    *filtered, mixed, sharded = (
        df.collect() for df in compute_stage_results(spark, docs, data_dir)
    )

    for rows, retained_ids in zip(filtered, ([101, 102, 103, 104], [101, 104], [101])):
        assert sorted(row.doc_id for row in rows) == [*range(60), *retained_ids]
    assert {row.text for row in filtered[-1]} == {
        article,
        *(text for _, text, _ in CLEAN_ROWS),
    }
    assert all(row.n_chars == len(row.text) for row in filtered[0] + mixed)
    word_counts = Counter()
    for row in mixed:
        word_counts[row.source] += len(corpus.split_words(row.text))
    assert word_counts == {"site0": 6180, "site1": 4970, "site2": 2485}
    assert Counter(row[:5] for row in sharded) == Counter(row[:5] for row in mixed)
    assert len({(row.shard, row.slot) for row in sharded}) == len(mixed)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_preserve_schema_on_edge_case_rows(spark, data_dir, name):
    rows = [
        (doc_id, text, None if doc_id else "web")
        for doc_id, text in corpus.make_edge_case_rows()
    ]
    docs = corpus.with_clashing_columns(corpus.documents(spark, rows))
    result = stage(dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir))
    assert result.dtypes == docs.dtypes
    corpus.assert_preserves_columns(result)
    expected_null_count = 2 if name in ("near_duplicates", "decontamination") else 0
    assert result.filter("text IS NULL").count() == expected_null_count


def test_empty_table(spark, data_dir):
    assert (
        compute_stage_results(spark, corpus.documents(spark, []), data_dir)[
            -1
        ].collect()
        == []
    )


def test_sample_tables(spark, sample_dir):
    loads = dict(
        corpus_pipeline.run(spark, sample_dir).groupBy("shard").sum("size").collect()
    )
    assert set(loads) == set(range(24)) and max(loads.values()) < 1.02 * min(
        loads.values()
    )
