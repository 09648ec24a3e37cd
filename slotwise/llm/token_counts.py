"""Token counting with a batched Arrow UDF that returns only the counts.

A tokenizer uses roughly a hundred times its input size in memory, so long texts are split into
chunks at boundaries that preserve tokenization, and the chunks are encoded in batches of similar
byte size. If the tokenizer config guarantees that every word boundary is safe, texts are split into
words and each distinct word in a batch of texts is encoded only once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, octet_length

from slotwise.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
    slice_by_size,
    flatten_bytes,
    counts_to_offsets,
)
from slotwise.llm.documents import null_to_empty, read_documents
from slotwise.session import register_pickle_by_value

register_pickle_by_value(__name__)

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

EncodeFn = Callable[[list[str]], list[list[int]]]

# Candidate split points: a letter or digit followed by whitespace, a comma or a period.
_WORD_END_PATTERN = re.compile(r"(?<=[^\W_])[\s,.，、。]")

# Number of characters on each side used to validate a split point.
_CONTEXT_CHARS = 64

# The last two UTF-8 bytes of each whitespace character. U+3000 is the highest such code point.
_WHITESPACE_BYTE_SUFFIXES = [
    chr(code).encode()[-2:] for code in range(0x3001) if chr(code).isspace()
]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    piece_chars: int = 16_384,
    batch_bytes: int = 1 << 16,
    buffer_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full text. Both are 0 for null or empty text.

    ``tokenizer_path`` is a driver-local path to a Hugging Face tokenizers ``.json`` file or a
    SentencePiece ``.model`` file. Special tokens, truncation and padding are disabled. A span with
    no safe split point is encoded whole. No shuffle is needed, and duplicate rows get the same
    counts. Each task buffers ``buffer_bytes`` of text and encodes ``batch_bytes`` at a time;
    neither setting affects the counts.
    """
    path = Path(tokenizer_path)
    if path.suffix not in (".json", ".model"):
        raise ValueError(f"{path.name} is neither a .json nor a .model file.")
    content = path.read_bytes()
    count_fn = (
        _count_tokens_by_word
        if respects_word_boundaries(path.suffix, content)
        else _count_text_tokens
    )
    # Safe to broadcast: vocabulary size is independent of corpus size.
    tokenizer = docs.sparkSession.sparkContext.broadcast((path.suffix, content))

    @arrow_udf("long")
    def count_tokens_udf(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = load_encoder(*tokenizer.value)
        batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
        for batch in split_batches_by_bytes(batches, "text", buffer_bytes):
            yield pa.array(count_fn(batch["text"], encode, piece_chars, batch_bytes))

    text = null_to_empty("text")
    return docs.withColumns(
        {"n_bytes": octet_length(text).cast("long"), "n_tokens": count_tokens_udf(text)}
    )


def load_encoder(suffix: str, content: bytes) -> EncodeFn:
    """Return a function that encodes texts to token IDs, importing only the library it needs."""
    if suffix == ".model":
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=content)
        return lambda texts: processor.encode(texts, num_threads=1)

    from tokenizers import Tokenizer

    # Disable tokenizer threads by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def respects_word_boundaries(suffix: str, content: bytes) -> bool:
    """Return whether ``split_words`` is guaranteed to leave the tokenization unchanged.

    This holds for the standard byte-level regex, which matches a space only at the start of a match
    or after other whitespace, provided no other setting modifies the text before matching.
    """
    if suffix != ".json":
        return False
    config = json.loads(content)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config.get("normalizer")
        and not any(
            token["rstrip"] or " " in token["content"]
            for token in config.get("added_tokens", [])
        )
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space that follows a word. Return the words and per-text word offsets."""
    is_word_end = np.ones((256, 256), bool)
    for suffix in _WHITESPACE_BYTE_SUFFIXES:
        is_word_end[(..., *suffix)] = False
    data, offsets = flatten_bytes(texts)
    spaces = np.flatnonzero(data[2:] == 0x20) + 2
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = is_word_end[data[spaces - 2], data[spaces - 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def split_at_token_boundaries(
    text: str, encode: EncodeFn, piece_chars: int
) -> Iterator[str]:
    """Yield chunks of about ``piece_chars`` characters that tokenize the same as the full text.

    Each split point is validated with the tokenizer: the surrounding text must encode identically
    with and without the split. For tokenizers that add a prefix space, the space at the split point
    is dropped.
    """
    start, search_from = 0, piece_chars
    while match := _WORD_END_PATTERN.search(text, search_from):
        pos = match.start()
        left = text[max(start, pos - _CONTEXT_CHARS) : pos]
        right = text[pos : pos + _CONTEXT_CHARS]
        full_ids, left_ids, *right_candidates = encode(
            [left + right, left, right, right[1:]]
        )
        search_from = pos + _CONTEXT_CHARS
        for skipped, right_ids in enumerate(right_candidates):
            if left_ids + right_ids == full_ids:
                yield text[start:pos]
                start = pos + skipped
                search_from = pos + skipped + piece_chars
                break
    yield text[start:]


def _count_tokens_by_word(
    texts: pa.Array, encode: EncodeFn, piece_chars: int, batch_bytes: int
) -> np.ndarray:
    words, offsets = split_words(texts)
    words = words.dictionary_encode()
    counts = _count_text_tokens(words.dictionary, encode, piece_chars, batch_bytes)
    return np.diff(counts_to_offsets(counts[words.indices.to_numpy()])[offsets])


def _count_text_tokens(
    texts: pa.Array, encode: EncodeFn, piece_chars: int, batch_bytes: int
) -> np.ndarray:
    chunks, row_indices = [], []
    for row, text in enumerate(texts.to_pylist()):
        for chunk in (
            split_at_token_boundaries(text, encode, piece_chars)
            if len(text) > piece_chars
            else [text]
        ):
            chunks.append(chunk)
            row_indices.append(row)
    counts = np.zeros(len(texts), np.int64)
    for batch in slice_by_size(
        np.array([len(chunk.encode()) for chunk in chunks]), batch_bytes
    ):
        np.add.at(
            counts, row_indices[batch], [len(ids) for ids in encode(chunks[batch])]
        )
    return counts


def run_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return byte and token counts per document, and flag documents over 512 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(read_documents(spark, data_dir), path).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
