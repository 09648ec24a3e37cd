"""Small synthetic corpora and helpers shared by the brute-force reference checks."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate and output columns, in mixed case.
CLASHING_COLUMNS = (
    "row",
    "digest",
    "size",
    "Group",
    "key",
    "count",
    "node",
    "words",
    "lines",
    "spans",
    "leader",
    "turn",
    "SHARD",
    "slot",
    "taken",
    "epoch",
    "kept",
    "leaks",
    "n_tokens",
    "secrets",
    "removed",
    "component_id",
    "verdict",
    "a.b",
)

_SYLLABLES = "ka lo mi ne su tra vel dö ri pan go zé fu chi".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def generate_words(rng, count):
    """Generate ``count`` synthetic words, with short words repeating most often."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng, count):
    """Generate a text of ``count`` words with random sentence and line breaks."""
    separators = rng.choices([" ", ". ", ".\n"], [30, 2, 1], k=count - 1) + ["."]
    return "".join(
        word + sep for word, sep in zip(generate_words(rng, count), separators)
    )


def replace_random_words(rng, text, num_replacements):
    """Return ``text`` with up to ``num_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for replacement in generate_words(rng, num_replacements):
        words[rng.randrange(len(words))] = replacement + "x"
    return " ".join(words)


def make_edge_case_rows():
    """Return (id, text) rows with nulls, blanks, duplicates, unusual whitespace and a huge text."""
    rng = random.Random(99)
    duplicate_text = generate_text(rng, 60)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "one"),
        (904, "ONE"),
        (905, "no break   \x00 \x1c \x85 🙂 İß\r\nnext\n\n"),
        (906, duplicate_text),
        (906, duplicate_text),
        (906, generate_text(rng, 40)),
        (None, duplicate_text),
        (None, generate_text(rng, 50)),
        (None, None),
        (-(2**62), generate_text(rng, 60_000)),
    ]


def documents(spark, rows, partitions=3):
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples."""

    def make_row(doc_id, text, source="web"):
        return doc_id, text, None, source, len(text) if text else None

    return spark.createDataFrame(
        [make_row(*row) for row in rows], DOCUMENT_SCHEMA
    ).coalesce(partitions)


def with_clashing_columns(df):
    return df.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})


def assert_preserves_columns(result, *overwritten):
    """Assert that each clashing column appears once, unchanged unless listed in ``overwritten``."""
    names = [name.lower() for name in result.columns]
    assert len(names) == len(set(names))
    preserved = [
        f"`{name}`" for name in CLASHING_COLUMNS if name.lower() not in overwritten
    ]
    assert {value for row in result.select(preserved).collect() for value in row} == {
        "mine"
    }


def read_sample_rows(sample_dir, table="documents", columns=("doc_id", "text")):
    """Read the given columns of a supplied sample table as tuples."""
    rows = pq.read_table(
        f"{sample_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
