"""Input table readers and column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    regexp_count,
    sha2,
    struct,
    substring,
    unhex,
)

# In Spark regexes, whitespace is exactly U+0020 and U+0009 to U+000D.
SPACE, NOT_SPACE = r"\s", r"\S"
WORD_PATTERN = f"{NOT_SPACE}+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items to exclude from the corpus: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the whitespace-delimited words in ``text``."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def digest(value: Column | str) -> Column:
    """Hash a string or binary value to a 16-byte shuffle key. Null maps to empty bytes."""
    return coalesce(substring(unhex(sha2(value, 256)), 1, 16), lit(b""))


def pack_rows(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and add ``extra_columns``."""
    return rows.select(struct("*").alias("row"), *_alias_columns(extra_columns))


def unpack_rows(packed: DataFrame, *names: str, **results: Column) -> DataFrame:
    """Undo ``pack_rows`` and append the result columns, replacing any with the same name."""
    results = {name: col(name) for name in names} | results
    passthrough = col("row").dropFields(*results).alias("row")
    return packed.select(passthrough, *_alias_columns(results)).select(
        "row.*", *results
    )


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of downstream use.

    Catalyst may inline a projected expression into a filter or into the body of a lambda, where it
    would run for every array element. Wrapping the expression in a generator prevents this.
    """
    return rows.select("*", inline(array(struct(*_alias_columns(columns)))))


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
