import json
import os
import random
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from slotwise.llm.token_counts import (
    count_tokens,
    respects_word_boundaries,
    load_encoder,
    run_token_counts,
    split_at_token_boundaries,
    split_words,
)
from tests.llm import corpus
from tests.support import to_multiset

TOKENIZER_FILES = ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model")
FRAGMENTS = (
    "word",
    "Other",
    " ",
    " ",
    "   ",
    "\n",
    "\n\n",
    "\t",
    "\r\n",
    "'s",
    "'ll",
    ".",
    "...",
    ",",
    "12",
    "3.5",
    "<|endoftext|>",
    "<s>",
    "é",
    "é",
    " ",
    "語",
    "，",
    "。",
    "🙂",
    "▁",
    "Σ",
    "a" * 90,
)


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_reference_token_counter(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=get_tokenizer_path(name))
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def make_edge_case_texts(count):
    rng = random.Random(2)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(400))) for _ in range(count)]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunked_encoding_matches_full_text_encoding(name):
    path = Path(get_tokenizer_path(name))
    encode = load_encoder(path.suffix, path.read_bytes())
    for text in make_edge_case_texts(150):
        assert (
            sum(encode(list(split_at_token_boundaries(text, encode, 70))), [])
            == encode([text])[0]
        )
    chunks = split_at_token_boundaries(
        corpus.generate_text(random.Random(3), 2000), encode, 100
    )
    assert max(map(len, chunks)) < 400


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_match_reference_tokenizer(spark, name):
    rows = [
        *enumerate(make_edge_case_texts(40)),
        *corpus.make_edge_case_rows(),
        (1, "x" * 50_000),
    ]
    docs = corpus.with_clashing_columns(corpus.documents(spark, rows))
    result = count_tokens(
        docs, get_tokenizer_path(name), piece_chars=300, batch_bytes=1000
    )
    count_reference_tokens = make_reference_token_counter(name)
    expected = [
        (doc_id, len((text or "").encode()), count_reference_tokens(text))
        for doc_id, text in rows
    ]
    assert to_multiset(result.select("doc_id", "n_bytes", "n_tokens")) == to_multiset(
        expected
    )
    assert "Exchange" not in corpus.get_executed_plan(result)
    corpus.assert_preserves_columns(result, "n_tokens")


def test_per_word_encoding_matches_full_text_encoding():
    encode = load_encoder(
        ".json", Path(get_tokenizer_path(TOKENIZER_FILES[0])).read_bytes()
    )
    whitespace = [chr(code) for code in range(0x10000) if chr(code).isspace()]
    boundary_fragments = [
        "",
        *whitespace,
        "\u180e",
        "\u200b",
        "\ufeff",
        "à",
        "…",
        "'",
        *FRAGMENTS,
    ]
    boundary_texts = [
        f"a{left}{left} {right} b"
        for left, right in product(boundary_fragments, repeat=2)
    ]
    texts = ["", " ", *boundary_texts, *make_edge_case_texts(150), "a", " b", ""]
    words, offsets = split_words(pa.array(["left out", *texts])[1:])
    tokens = encode(words.to_pylist())
    assert [sum(tokens[start:end], []) for start, end in pairwise(offsets)] == encode(
        texts
    )
    assert split_words(pa.array(["né à  Lyon"]))[0].to_pylist() == [
        "né",
        " à",
        "  Lyon",
    ]


def test_word_splitting_requires_compatible_tokenizer_config():
    paths = [Path(get_tokenizer_path(name)) for name in TOKENIZER_FILES]
    assert [respects_word_boundaries(p.suffix, p.read_bytes()) for p in paths] == [
        True,
        False,
        False,
    ]
    config = json.loads(paths[0].read_bytes())
    pre_tokenizer = config["pre_tokenizer"]
    added_token = config["added_tokens"][0]
    for override in (
        {"normalizer": {"type": "Strip", "strip_left": True, "strip_right": True}},
        {"pre_tokenizer": None},
        {"pre_tokenizer": pre_tokenizer | {"use_regex": False}},
        {"pre_tokenizer": pre_tokenizer | {"add_prefix_space": True}},
        {"added_tokens": [added_token | {"content": "two words"}]},
        {"added_tokens": [added_token | {"rstrip": True}]},
    ):
        assert not respects_word_boundaries(
            ".json", json.dumps(config | override).encode()
        )


def test_null_and_empty_texts_have_zero_tokens(spark):
    result = count_tokens(
        corpus.documents(spark, [(1, None), (2, "")]),
        get_tokenizer_path(TOKENIZER_FILES[0]),
    )
    assert to_multiset(result.select("doc_id", "n_tokens")) == to_multiset(
        [(1, 0), (2, 0)]
    )


def test_empty_table_and_unsupported_tokenizer_format(spark):
    docs = corpus.documents(spark, [])
    assert count_tokens(docs, get_tokenizer_path(TOKENIZER_FILES[0])).collect() == []
    with pytest.raises(ValueError, match="neither"):
        count_tokens(docs, "vocabulary.txt")


def test_sample_tables(spark, sample_dir):
    count_reference_tokens = make_reference_token_counter(TOKENIZER_FILES[0])
    rows = corpus.read_sample_rows(sample_dir)
    counts = [
        (doc_id, len(text.encode()), count_reference_tokens(text))
        for doc_id, text in rows
    ]
    assert to_multiset(run_token_counts(spark, sample_dir)) == to_multiset(
        (*row, row[2] > 512) for row in counts
    )
