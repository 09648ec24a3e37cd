"""Skew tests: a hot key with a third of all rows is spread across tasks, even without broadcast."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from slotwise.llm.decontamination import find_leaks
from slotwise.llm.jaccard_join import jaccard_groups
from slotwise.llm.mixing import plan_mix
from slotwise.llm.repeated_spans import remove_repeats
from slotwise.operators import skew
from tests.llm import corpus
from tests.support import settings

NUM_DUPLICATES = 150
DUPLICATE_TEXT = corpus.generate_text(random.Random(20), 50)

PLAIN_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def docs(spark, monkeypatch):
    """Yield unique documents interleaved with duplicate rows that have id -1 and a null source."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    rng = random.Random(21)
    rows = [
        (n, corpus.generate_text(rng, 50)) if n % 3 else (-1, DUPLICATE_TEXT, None)
        for n in range(3 * NUM_DUPLICATES)
    ]
    with settings(spark, PLAIN_SHUFFLE_SETTINGS):
        yield corpus.documents(spark, rows, 1).repartition(8)


def check_and_split_duplicates(result):
    """Check row counts and partition skew, then return the duplicate rows and the unique rows."""
    rows = result.withColumn("task", spark_partition_id()).collect()
    duplicates = [row for row in rows if row.doc_id == -1]
    assert (len(duplicates), len(rows)) == (NUM_DUPLICATES, 3 * NUM_DUPLICATES)
    assert max(Counter(row.task for row in duplicates).values()) < 0.6 * NUM_DUPLICATES
    return duplicates, [row for row in rows if row.doc_id != -1]


def test_repeated_spans(docs):
    duplicates, unique_rows = check_and_split_duplicates(remove_repeats(docs))
    assert {row.kept_text for row in duplicates} == {""}
    assert all(row.kept_text == row.text for row in unique_rows)


def test_jaccard_groups(docs):
    duplicates, unique_rows = check_and_split_duplicates(jaccard_groups(docs))
    assert {(row.component_id, row.n_links) for row in duplicates} == {
        (-1, NUM_DUPLICATES - 1)
    }
    assert all(
        (row.component_id, row.n_links) == (row.doc_id, 0) for row in unique_rows
    )


def test_benchmark_leaks(spark, docs):
    benchmark = spark.createDataFrame(
        [(1, DUPLICATE_TEXT)], "item_id long, text string"
    )
    duplicates, unique_rows = check_and_split_duplicates(find_leaks(docs, benchmark))
    assert all(row.contaminated for row in duplicates) and not any(
        row.contaminated for row in unique_rows
    )


def test_source_mix(spark, docs):
    weights = spark.createDataFrame(
        [(None, 1), ("web", 2)], "source string, weight int"
    )
    duplicates, unique_rows = check_and_split_duplicates(
        plan_mix(docs, weights, total_share=2)
    )
    assert {row.taken for row in duplicates + unique_rows} == {100}
