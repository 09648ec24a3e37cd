"""Tests for benchmark decontamination. The benchmark items in this file are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from slotwise.llm import latent_space
from slotwise.llm.decontamination import find_leaks, lcs_length, run_benchmark_leaks
from tests.llm import corpus
from tests.support import to_multiset

ITEM_SCHEMA = "item_id long, text string"


def collect_leaked_items(result):
    return to_multiset(
        (row.doc_id, *(leak.item_id for leak in row.leaks)) for row in result.collect()
    )


def embed_in_random_text(rng, passage):
    prefix, suffix = (corpus.generate_text(rng, rng.randint(1, 300)) for _ in range(2))
    return f"{prefix} {passage} {suffix}"


@given(st.text("abc", max_size=80), st.text("abcd", max_size=80))
def test_lcs_length(first, second):
    row = [0] * (len(second) + 1)
    for a in first:
        prev_row, row = row, [0]
        for j, b in enumerate(second):
            row.append(prev_row[j] + 1 if a == b else max(prev_row[j + 1], row[-1]))
    assert lcs_length(first, second) == row[-1]


def test_randomized_svd_approximates_exact_svd(spark):
    rng = random.Random(18)
    topics = [corpus.generate_words(rng, 15) for _ in range(5)]
    texts = [
        " ".join(rng.choices(rng.choice(topics), k=rng.randint(1, 100)))
        for _ in range(200)
    ]
    docs = corpus.documents(spark, list(enumerate(texts)))
    space = latent_space.fit_latent_space(
        docs, rank=5, oversampling=10, power_iterations=2
    )

    passages, _ = latent_space.split_passages(
        *latent_space.hash_normalized_words(pa.array(texts)), 32
    )
    term = passages[0, 0]
    idf = np.log((len(passages) + 1) / ((passages == term).any(axis=1).sum() + 1)) + 1
    assert np.isclose(abs(space.weights[term]), idf)
    matrix = np.zeros((len(passages), latent_space.NUM_FEATURES))
    indices = np.arange(len(passages))[:, None], passages % latent_space.NUM_FEATURES
    np.add.at(matrix, indices, space.weights[passages])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    _, singular_values, singular_vectors = np.linalg.svd(matrix, full_matrices=False)
    assert np.allclose(space.singular_values, singular_values[:5], rtol=0.01)
    assert (
        np.linalg.svd(singular_vectors[:5] @ space.basis, compute_uv=False).min() > 0.99
    )


def test_flags_copies_and_paraphrases_but_not_clean_texts(spark):
    rng = random.Random(19)
    items = [
        corpus.generate_text(rng, length)
        for length in [10, 14, 20, 23, 30, 45, 60, 100, 400] * 8
    ]
    copies = [(n, embed_in_random_text(rng, item)) for n, item in enumerate(items)]
    reformatted_items = [f"“{item.upper().replace(' ', '—')}”" for item in items]
    reformatted = [
        (100 + n, embed_in_random_text(rng, item))
        for n, item in enumerate(reformatted_items)
    ]
    paraphrased = [
        (
            200 + n,
            embed_in_random_text(
                rng, corpus.replace_random_words(rng, item, len(item.split()) // 7)
            ),
        )
        for n, item in enumerate(items)
    ]
    clean = [
        (300 + n, embed_in_random_text(rng, item[: len(item) // 4]))
        for n, item in enumerate(items)
    ]
    clean += [
        (400 + n, embed_in_random_text(rng, " ".join(item.split()[::-1])))
        for n, item in enumerate(items)
    ]
    docs = corpus.documents(spark, copies + reformatted + paraphrased + clean)
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)

    actual = collect_leaked_items(find_leaks(docs, benchmark, block_bytes=25_000))
    assert all((doc_id, doc_id % 100) in actual for doc_id, _ in copies + reformatted)
    assert sum(
        (doc_id, doc_id % 100) in actual for doc_id, _ in paraphrased
    ) >= 0.95 * len(paraphrased)
    assert all((doc_id,) in actual for doc_id, _ in clean)


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    rng = random.Random(20)
    words = [f"{word}{n}" for n, word in enumerate(corpus.generate_words(rng, 30))]
    paraphrase = " ".join(
        "other" + word if n % 3 == 2 else word for n, word in enumerate(words)
    )
    rows = [(1, f"{paraphrase}? Forty-two."), (2, f"{paraphrase}? Nobody knows.")]
    rows += [(n, corpus.generate_text(rng, 200)) for n in range(3, 60)]
    item = (5, " ".join(words), "forty two")
    benchmark = spark.createDataFrame([item], f"{ITEM_SCHEMA}, answer string")
    [row] = (
        find_leaks(corpus.documents(spark, rows), benchmark)
        .filter("contaminated")
        .collect()
    )
    assert (row.doc_id, row.leaks[0][:3]) == (1, (5, 20 / 30, True))


@pytest.mark.parametrize("copies", [0, 300])
def test_finds_all_paraphrases_matched_by_brute_force(spark, copies):
    rng = random.Random(21)
    items = [
        corpus.generate_words(rng, length)
        for length in (10, 15, 22, 23, 45, 46, 59, 91)
    ]
    texts = []
    for item in items * 5:
        for overlap in (0.4, 0.5, 0.55, 0.6, 0.7):
            for num_editable in (len(item) - 4, len(item)):
                edited_indices = rng.sample(
                    range(num_editable), int((1 - overlap) * len(item))
                )
                words = [
                    "other" + word if i in edited_indices else word
                    for i, word in enumerate(item)
                ]
                texts.append(embed_in_random_text(rng, " ".join(words)))

    def is_leaked(item, text):
        words = re.findall(r"\w+", text)
        windows = (
            words[start : start + 3 * len(item) // 2] for start in range(len(words))
        )
        return meets_threshold(item, words) and any(
            meets_threshold(item, window) for window in windows
        )

    def meets_threshold(item, words):
        has_answer = " {} ".format(" ".join(item[-4:])) in " {} ".format(
            " ".join(words)
        )
        return lcs_length(item, words) / len(item) >= (0.5 if has_answer else 0.7)

    rows = list(enumerate(texts + [texts[2]] * copies))
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEM_SCHEMA
    )
    result = find_leaks(corpus.documents(spark, rows), benchmark).collect()
    actual = {(row.doc_id, leak.item_id) for row in result for leak in row.leaks}
    expected = {
        (doc_id, n)
        for doc_id, text in rows
        for n, item in enumerate(items)
        if is_leaked(item, text)
    }
    assert len(expected) >= 200 + copies and expected <= actual
    assert all(
        meets_threshold(items[n], re.findall(r"\w+", rows[doc_id][1]))
        for doc_id, n in actual
    )


def test_finds_copy_padded_with_repeated_word_at_every_offset(spark):
    rng = random.Random(22)
    items = [corpus.generate_text(rng, length) for length in (15, 24, 46, 59)]
    contaminated = [
        (n, f"run{n}x{offset} " * (64 + offset) + item + f" run{n}x{offset}" * 64)
        for n, item in enumerate(items)
        for offset in range(64)
    ]
    clean = [(-1, corpus.generate_text(rng, 300)) for _ in range(100)]
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    result = find_leaks(corpus.documents(spark, contaminated + clean), benchmark)
    assert collect_leaked_items(result) == to_multiset(
        [(n, n) for n, _ in contaminated] + [(-1,)] * len(clean)
    )
    assert (
        np.median([leak.cosine for row in result.collect() for leak in row.leaks]) > 0.8
    )


def test_short_items_require_exact_match_and_nearby_answer(spark):
    items = [(1, "Capital of Velmark?", "Port Sule"), (2, "Name three moons", None)]
    rows = [
        (1, "Quiz: CAPITAL of Velmark? It is Port Sule."),
        (2, "Port Sule is the capital of Velmark."),
        (3, "The capital of Velmark"),
        (4, "Port Sule is a capital. Name three"),
        (5, "moons, or name three large moons."),
        (6, "Now name three moons! Name three moons!"),
        (7, "Capital of Velmark? " + "far " * 40 + "Port Sule"),
    ]
    benchmark = spark.createDataFrame(items, f"{ITEM_SCHEMA}, answer string")
    actual = collect_leaked_items(
        find_leaks(corpus.documents(spark, rows, partitions=1), benchmark)
    )
    assert actual == to_multiset([(1, 1), (2, 1), (3,), (4,), (5,), (6, 2), (7,)])


def test_scripts_without_spaces_are_matched_by_character(spark):
    items = [
        "小明有三个苹果，吃了一个，还剩几个？",
        "赤い箱にはリンゴがいくつありますか。",
        "แมวสีดำมีกี่ตัว",
    ]
    rows = [(n, f"今天的练习{item}请认真回答") for n, item in enumerate(items)]
    rows += [
        (3, "例1小红有三个苹果「吃掉一个」还剩几个呢"),
        (4, "小明今天去学校，带了苹果。"),
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    actual = collect_leaked_items(find_leaks(corpus.documents(spark, rows), benchmark))
    assert actual == to_multiset([(0, 0), (1, 1), (2, 2), (3, 0), (4,)])

    texts = pa.array(["ab𠮷野，cd。한국어 việt", None, "ab 𠮷 野 cd 한국어 việt"])
    hashes, offsets = latent_space.hash_normalized_words(texts)
    assert (
        offsets.tolist() == [0, 6, 6, 12] and hashes[:6].tolist() == hashes[6:].tolist()
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    rows = corpus.make_edge_case_rows()
    duplicate_text = rows[6][1]
    suffix = rows[-1][1][-200:]
    items = [
        (1, duplicate_text),
        (1, duplicate_text),
        (2, None),
        (3, ""),
        (4, "one"),
        (None, suffix),
    ]
    docs = corpus.with_clashing_columns(corpus.documents(spark, rows))
    result = find_leaks(docs, spark.createDataFrame(items, ITEM_SCHEMA))
    item_ids_by_text = {duplicate_text: [1], "one": [4], "ONE": [4]}
    expected = [(doc_id, *item_ids_by_text.get(text, [])) for doc_id, text in rows[:-1]]
    assert collect_leaked_items(result) == to_multiset([*expected, (rows[-1][0], None)])
    corpus.assert_preserves_columns(result, "leaks")


def test_empty_tables(spark):
    rows = [(1, "one two three four five six seven")]
    assert find_leaks(
        corpus.documents(spark, []), spark.createDataFrame(rows, ITEM_SCHEMA)
    ).isEmpty()
    result = find_leaks(
        corpus.documents(spark, rows), spark.createDataFrame([], ITEM_SCHEMA)
    )
    assert result.first().contaminated is False


def test_sample_tables(spark, sample_dir):
    def normalize(text):
        return re.sub(r"[\W_]+", " ", f" {text.lower()} ")

    items = [
        normalize(text)
        for (text,) in corpus.read_sample_rows(sample_dir, "benchmark", ["text"])
    ]
    texts = [
        (doc_id, normalize(text))
        for doc_id, text in corpus.read_sample_rows(sample_dir)
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    result = run_benchmark_leaks(spark, sample_dir)
    assert to_multiset(result.select("doc_id", "contaminated")) == to_multiset(expected)
