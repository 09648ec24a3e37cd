import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct

from slotwise.llm.sharding import (
    assign_shards,
    assign_least_loaded,
    run_balanced_shards,
    write_shards,
)
from tests.llm import corpus
from tests.support import to_multiset


def check_and_get_shard_loads(rows):
    """Assert that no group spans shards and slots are contiguous, then return the sorted loads."""
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for row in rows:
        shards_by_text[row.text].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
        loads[row.shard] += row.size
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(loads.values())


def make_skewed_rows():
    rng = random.Random(1)
    rows = [(n, f"{n} " + "x" * int(rng.lognormvariate(4, 1))) for n in range(3000)]
    return rows + [(n, "copy") for n in range(3000, 4500)]


def test_assigns_each_size_to_least_loaded_shard():
    assert assign_least_loaded([7, 5, 4, 3, 3, 1], [0, 0, 0]) == [0, 1, 2, 2, 1, 0]
    assert assign_least_loaded([2, 2], [0, 9, 0], first=2) == [2, 0]


@pytest.mark.parametrize("largest_groups", [0, 10, 10_000])
def test_single_lane_loads_match_sequential_greedy_assignment(spark, largest_groups):
    rows = make_skewed_rows()
    group_sizes = Counter()
    expected = [0] * 5
    for _, text in rows:
        group_sizes[text] += len(text) + 8
    for size in sorted(group_sizes.values(), reverse=True):
        expected[expected.index(min(expected))] += size
    docs = corpus.documents(spark, rows)
    result = assign_shards(
        docs, 5, largest_groups=largest_groups, lane_groups=len(rows)
    )
    assert check_and_get_shard_loads(result.collect()) == sorted(expected)


def test_multiple_lanes_balance_skewed_groups_regardless_of_row_order(spark):
    def collect_assignments(rows, num_partitions):
        docs = corpus.documents(spark, rows, num_partitions)
        return assign_shards(docs, 8, largest_groups=3, lane_groups=300).collect()

    result = collect_assignments(make_skewed_rows(), 1)
    loads = check_and_get_shard_loads(result)
    assert len(loads) == 8 and loads[-1] < 1.01 * loads[0]
    assert to_multiset(result) == to_multiset(
        collect_assignments(make_skewed_rows()[::-1], 5)
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs = corpus.with_clashing_columns(
        corpus.documents(spark, corpus.make_edge_case_rows())
    )
    result = assign_shards(docs)
    expected = [
        (doc_id, text, len((text or "").encode()) + 8)
        for doc_id, text in corpus.make_edge_case_rows()
    ]
    assert to_multiset(result.select("doc_id", "text", "size")) == to_multiset(expected)
    assert len(check_and_get_shard_loads(result.collect())) == len(
        {text for _, text in corpus.make_edge_case_rows()}
    )
    corpus.assert_preserves_columns(result, "size", "shard", "slot")


def test_writes_shards_with_custom_group_and_size_columns(spark, output_dir):
    docs = corpus.documents(
        spark, [(n, "x" * n or None, f"site{n % 4}") for n in range(12)]
    )
    write_shards(
        assign_shards(docs, 2, group="source", size=col("n_chars")), output_dir
    )
    shards = spark.read.parquet(output_dir).groupBy("shard")
    totals = shards.agg(F.sum("size"), countDistinct("source"))
    assert to_multiset(totals) == to_multiset([(0, 33, 2), (1, 33, 2)])


def test_empty_table(spark):
    assert assign_shards(corpus.documents(spark, [])).count() == 0


def test_sample_tables(spark, sample_dir):
    result = run_balanced_shards(spark, sample_dir)
    texts = [
        (doc_id, text.encode()) for doc_id, text in corpus.read_sample_rows(sample_dir)
    ]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert to_multiset(result.drop("shard", "slot")) == to_multiset(expected)
    loads = dict(result.groupBy("shard").sum("size").collect())
    assert set(loads) == set(range(24)) and max(loads.values()) < 1.01 * min(
        loads.values()
    )
