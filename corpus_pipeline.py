"""Build training shards from a raw corpus: clean, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output and the input data directory. All
stages except the last preserve the input columns, regardless of their names. Empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from slotwise.llm.decontamination import find_leaks
from slotwise.llm.documents import pack_rows, read_benchmark, read_documents
from slotwise.llm.jaccard_join import drop_near_duplicates
from slotwise.llm.mixing import assign_cyclic_weights, apply_mix_plan, plan_mix
from slotwise.llm.quality import clean_documents
from slotwise.llm.sharding import assign_shards
from slotwise.sources.scratch import interim_tables, stage


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules. Rows with null text are dropped."""
    valid_df = clean_documents(_pack_rows(docs, "text")).filter("kept")
    return _replace_text(valid_df, col("clean_text"))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Documents with no words are all kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Rows with null text are kept."""
    flagged_df = find_leaks(_pack_rows(docs, "text"), read_benchmark(spark, data_dir))
    return flagged_df.filter("NOT contaminated").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting a document once per epoch it is sampled in.

    The document that exhausts a source's budget is truncated. Documents with no words are dropped.
    """
    plan = plan_mix(
        _pack_rows(docs, "doc_id", "text", "source"), assign_cyclic_weights(docs)
    )
    return _replace_text(apply_mix_plan(plan), col("text"))


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns. Identical texts go to the same shard."""
    return assign_shards(docs)


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training shards from the corpus in ``data_dir``, materializing each stage's output."""
    docs = read_documents(spark, data_dir)
    *upstream_stages, (_, final_stage_fn) = STAGES
    with interim_tables(spark) as materialize:
        for _, stage_fn in upstream_stages:
            docs = materialize(stage_fn(spark, docs, data_dir))
        return stage(final_stage_fn(spark, docs, data_dir))


def _pack_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct that protects the input from column name collisions."""
    return pack_rows(docs, **{name: col(name) for name in columns})


def _replace_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Unpack ``row`` with its text replaced, recomputing ``n_chars`` where the text changed."""
    row = col("row").withField("text", text)
    if "n_chars" in packed_df.select("row.*").columns:
        n_chars = when(text != col("row.text"), length(text)).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return packed_df.select(row.alias("row")).select("row.*")
