import random
import re
from collections import Counter

from slotwise.llm.quality import LINE_FAULTS, clean_documents, run_quality_verdicts
from tests.llm import corpus
from tests.support import to_multiset

COUNT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)

# Synthetic lines mapped to the rule that removes them, or None if the line is kept.
LINE_CASES = {
    "Home | News | Sport | Weather.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "  » Back to top!": "navigation",
    "This site uses cookies.": "boilerplate",
    "© Example Ltd. All Rights Reserved.": "boilerplate",
    "cheap flights best deals book now": "punctuation",
    "WIN!! BIG!! NOW!!": "punctuation",
    "win$$$ big### now***.": "punctuation",
    "He said “it is fine.”": None,
    "The price rose by 5% & then fell to $20 | a record low for the year.": None,
    "これは文です。": None,
    "Licensed under the Apache License, Version 2.0.": None,
    " \t": None,
}


def counted(doc_id, text):
    text, words = text or "", corpus.split_words(text)
    lines = [line for line in text.split("\n") if corpus.split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    n_repeat_words = len({start + n for start in repeat_starts for n in range(5)})
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(7)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "A ",
        "a\n",
        "\n",
        " \n",
        "\t",
        "🙂#",
        "\r\n",
        "a ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(400)]
    rows = [
        *enumerate(texts),
        *corpus.make_edge_case_rows(),
        (1, "again " * 50_000),
        (2, "line.\n" * 50_000),
    ]
    result = clean_documents(
        corpus.with_clashing_columns(corpus.documents(spark, rows))
    )
    assert to_multiset(result.select(*COUNT_COLUMNS)) == to_multiset(
        counted(*row) for row in rows
    )
    assert result.where("kept IS NULL OR kept AND base_failed").count() == 0
    corpus.assert_preserves_columns(result, "kept")


def test_removes_low_quality_lines(spark):
    rng = random.Random(8)
    before = corpus.generate_text(rng, 40)
    after = corpus.generate_text(rng, 40)
    docs = corpus.documents(
        spark, list(enumerate(f"{before}\n{line}\n{after}" for line in LINE_CASES))
    )
    for row, (line, failed_rule) in zip(
        clean_documents(docs).orderBy("doc_id").collect(), LINE_CASES.items()
    ):
        assert [name for name in LINE_FAULTS if row[f"n_{name}_lines"]] == [
            failed_rule
        ] * bool(failed_rule), line
        assert row.kept and row.clean_text == (
            f"{before}\n{after}" if failed_rule else row.text
        )


def test_keeps_documents_with_at_most_30_percent_removed(spark):
    valid_line = (
        "one two three four five six seven eight nine ten eleven twelve thirty."
    )
    texts = [
        f"{valid_line}\n{'x' * 30}",
        f"{valid_line}\n{'x' * 31}",
        f"Hi.\n\n{valid_line}\n\nHi.",
    ]
    result = clean_documents(corpus.documents(spark, list(enumerate(texts)))).orderBy(
        "doc_id"
    )
    at_limit, over_limit, deduplicated = result.collect()
    assert at_limit.kept and at_limit.lost_share == 0.3
    assert not over_limit.kept and not over_limit.base_failed
    assert deduplicated.clean_text == f"Hi.\n\n{valid_line}\n"


def test_empty_table(spark):
    assert clean_documents(corpus.documents(spark, [])).collect() == []


def test_sample_tables(spark, sample_dir):
    result = run_quality_verdicts(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", corpus.get_executed_plan(result)
    )
    rows = corpus.read_sample_rows(sample_dir)
    assert to_multiset(result.select(*COUNT_COLUMNS)) == to_multiset(
        counted(*row) for row in rows
    )
    labels = dict(corpus.read_sample_rows(sample_dir, "labels", ("doc_id", "quality")))
    predictions = [
        row for row in result.where("NOT base_failed").collect() if row.doc_id in labels
    ]
    assert sum(
        row.kept == bool(labels[row.doc_id]) for row in predictions
    ) > 0.98 * len(predictions)
