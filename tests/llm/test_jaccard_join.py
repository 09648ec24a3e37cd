import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from slotwise.llm import voronoi
from slotwise.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_groups,
    run_jaccard_groups,
)
from tests.llm import corpus
from tests.support import to_multiset

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def find_similar_pairs_brute_force(shingle_sets, threshold):
    numerator, denominator = threshold.as_integer_ratio()
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap * denominator >= numerator * (
            len(left) + len(right) - overlap
        ):
            yield a, b


def find_connected_components(num_nodes, edges):
    components = [{n} for n in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for member in components[b]:
                components[member] = components[a]
    return components


def brute_force(rows, threshold=Fraction(4, 5), shingle_words=5):
    def build_shingles(words):
        starts = range(max(len(words) - shingle_words + 1, 1))
        return {" ".join(words[i : i + shingle_words]) for i in starts} - {""}

    shingle_sets = [
        build_shingles(corpus.split_lowercase_words(text)) for _, text in rows
    ]
    edges = list(find_similar_pairs_brute_force(shingle_sets, threshold))
    degrees = Counter(node for edge in edges for node in edge)
    for i, component in enumerate(find_connected_components(len(rows), edges)):
        ids = {rows[member][0] for member in component} - {None}
        yield rows[i][0], len(shingle_sets[i]), min(ids, default=None), degrees[i]


def make_clustered_rows():
    """Generate dense and sparse clusters, an overlap chain, exact duplicates and texts with shared lines."""
    rng = random.Random(14)
    dense_base = corpus.generate_text(rng, 200)
    sparse_base = corpus.generate_text(rng, 120)
    chain_words = corpus.generate_words(rng, 900)
    shared_lines = [corpus.generate_text(rng, 25) for _ in range(6)]
    texts = [
        *(
            corpus.replace_random_words(rng, dense_base, rng.choice([1, 1, 1, 3]))
            for _ in range(130)
        ),
        *(
            corpus.replace_random_words(rng, sparse_base, rng.randint(0, 5))
            for _ in range(90)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 800, 8)),
        *("\n".join(rng.sample(shared_lines, 4)) for _ in range(60)),
        *(corpus.generate_text(rng, 30) + "\n" + shared_lines[0] for _ in range(60)),
        *[dense_base] * 100,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def make_region_table(shingle_sets):
    num_nodes = len(shingle_sets)
    columns = {
        "node": range(num_nodes),
        "copies": [1] * num_nodes,
        "side": [voronoi.BOTH] * num_nodes,
    }
    return pa.table(
        {**columns, "shingles": [sorted(shingles) for shingles in shingle_sets]}
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
@pytest.mark.parametrize("seed", range(4))
def test_join_region_counts_each_similar_pair_once(threshold, seed):
    rng, values = random.Random(seed), range(-40, 40)
    centres = [set(rng.sample(values, rng.randint(6, 40))) for _ in range(5)]
    shingle_sets = [
        rng.choice(centres) ^ set(rng.sample(values, rng.randint(0, 5)))
        for _ in range(150)
    ]
    result = pa.Table.from_batches(
        voronoi.join_region(make_region_table(shingle_sets), threshold, 8, 0)
    ).to_pylist()
    edges = list(find_similar_pairs_brute_force(shingle_sets, threshold))
    degrees = Counter()
    for row in result:
        degrees[row["node"]] += row["links"]
    assert degrees == Counter(node for edge in edges for node in edge)
    assert find_connected_components(
        150, [(row["node"], row["partner"]) for row in result]
    ) == find_connected_components(150, edges)


def test_pivots_resolve_separated_dense_clusters_without_pairwise_comparison(
    monkeypatch,
):
    shingle_sets = [
        set(range(n % 2 * 90, n % 2 * 90 + 100)) ^ {n % 190, 1000 + n}
        for n in range(2000)
    ]
    monkeypatch.delattr(voronoi, "_compare")
    result = pa.Table.from_batches(
        voronoi.join_region(make_region_table(shingle_sets), Fraction(4, 5), 8, 0)
    )
    assert result["links"].to_pylist() == [999] * 2000


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(),
        JoinSettings(task_docs=25, leaf_docs=16),
        JoinSettings(0.5, 3, task_shingles=9000),
    ],
)
def test_clusters_match_brute_force(spark, settings):
    result = jaccard_groups(corpus.documents(spark, make_clustered_rows()), settings)
    expected = brute_force(
        make_clustered_rows(), settings.threshold, settings.shingle_words
    )
    assert to_multiset(result.select(*RESULT_COLUMNS)) == to_multiset(expected)


def test_handles_threshold_ties_short_texts_and_edge_cases(spark):
    texts = ["a b c d e f g h", "A b c d e f g h i", "a b c d e f"]
    texts += ["é x", "É x", "x  é", "x\té\n", "x é x"]
    rows = [
        *enumerate(texts),
        *corpus.make_edge_case_rows(),
        (50, corpus.make_edge_case_rows()[-1][1][9:]),
    ]
    result = jaccard_groups(corpus.with_clashing_columns(corpus.documents(spark, rows)))
    assert to_multiset(result.select(*RESULT_COLUMNS)) == to_multiset(brute_force(rows))
    assert (1, 5, 0, 1) in to_multiset(result.select(*RESULT_COLUMNS))
    corpus.assert_preserves_columns(result, "component_id")


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    docs = corpus.with_clashing_columns(
        corpus.documents(spark, corpus.make_edge_case_rows())
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    expected = [
        row for i, row in enumerate(corpus.make_edge_case_rows()) if i not in (4, 7, 9)
    ]
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(expected)


def test_empty_table(spark):
    assert jaccard_groups(corpus.documents(spark, [])).collect() == []


def test_sample_tables(spark, sample_dir):
    expected = brute_force(corpus.read_sample_rows(sample_dir))
    assert to_multiset(run_jaccard_groups(spark, sample_dir)) == to_multiset(expected)
