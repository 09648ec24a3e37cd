"""Round-trip CSV I/O with RFC 4180 quoting, UTF-8, a header and CRLF line endings.

Values are preserved, except that empty strings read back as null and timestamps lose fractional
seconds.

Spark's CSV source rewrites line breaks inside quoted fields and cannot split multiline files
across tasks, so this module reads and writes records as text lines.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    assert_true,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    from_csv,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from slotwise.functions.csv_fields import split_fields
from slotwise.schema import Field, Table
from slotwise.session import register_pickle_by_value
from slotwise.sources.files import change_suffixes

register_pickle_by_value(__name__)

_CSV_OPTIONS = {
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "mode": "FAILFAST",
}
_LINE_END = "\r\n"

# A power of two, so each task's first row id (a multiple of 2**33) aligns with a file boundary.
_ROWS_PER_FILE = 1 << 20


def write_csv(df: DataFrame, table: Table, path: str) -> None:
    """Write a table's declared columns as CSV to the new directory ``path``."""
    records = df.select(
        concat_ws(",", *map(_format_csv_field, table.fields)).alias("record")
    )
    # The first task writes a file even when empty, so give it a null row to emit the header.
    records = df.sparkSession.sql("SELECT string(NULL) AS record").union(records)
    is_file_start = monotonically_increasing_id() % _ROWS_PER_FILE == 0
    lines = records.select(
        concat_ws(_LINE_END, when(is_file_start, _format_header(table)), "record")
    )
    lines.write.option("maxRecordsPerFile", _ROWS_PER_FILE).text(
        path, lineSep=_LINE_END
    )
    change_suffixes(df.sparkSession, path, ".txt", ".csv")


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], table: Table
) -> DataFrame:
    """Read CSV files or directories with the table's schema, failing on a bad header or record."""
    records = _assemble_records(spark.read.text(paths, lineSep="\n"))
    record = col("text")
    header_matches = lower(replace(record, lit('"'))) == _format_header(table)
    header_check = assert_true(
        header_matches, concat(lit("Wrong CSV header in "), "file")
    ).isNull()
    should_skip = when(col("is_header"), header_check).otherwise(record == "")
    fields = inline(array(from_csv(record, table.ddl, _CSV_OPTIONS)))
    return records.filter(~should_skip).select(fields)


def _format_header(table: Table) -> str:
    return ",".join(table.columns)


def _format_csv_field(field: Field) -> Column:
    text = coalesce(col(field.name).cast("string"), lit(""))
    if field.type == "timestamp_ntz":
        return substring_index(text, ".", 1)
    if field.type != "string":
        return text
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)


def _assemble_records(raw_lines: DataFrame) -> DataFrame:
    """Assemble lines into records (``file``, ``is_header``, ``text``), which may span file blocks.

    A line ends a record if the file's cumulative quote count is even at that point. An initial scan
    counts quotes per block, so only the lines of multiline records need a shuffle.
    """
    lines = raw_lines.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        col("value").alias("text"),
        (regexp_count("value", lit('"')) % 2).alias("odd"),
    )
    cumulative_odd_count = F.sum("odd").over(
        Window.partitionBy("file").orderBy("block")
    )
    block_offsets = (
        lines.groupBy("file", "block")
        .agg(F.sum("odd").alias("odd"))
        .select(
            "file", "block", (cumulative_odd_count - col("odd")).alias("odd_before")
        )
        .filter("odd_before > 0")
    )
    output_schema = f"{lines.schema.toDDL()}, opens_block boolean, odd_in_block bigint"
    lines = lines.mapInArrow(_add_block_running_counts, output_schema)
    lines = lines.join(broadcast(block_offsets), ["file", "block"], "left").withColumns(
        {
            "odd_so_far": zeroifnull("odd_before") + col("odd_in_block"),
            "is_header": (col("block") == 0) & col("opens_block"),
        }
    )

    is_single_line = expr("odd = 0 AND odd_so_far % 2 = 0")
    ordered_lines = sort_array(collect_list(struct("block", "line", "text")))["text"]
    stray_quote_error = raise_error(concat(lit("Stray quote in "), "file"))
    validated_text = when(split_fields("text").isNull(), stray_quote_error).otherwise(
        col("text")
    )
    multiline_records = (
        lines.filter(~is_single_line)
        .groupBy("file", expr("(odd_so_far + 1) DIV 2"))
        .agg(
            bool_or("is_header").alias("is_header"),
            _strip_carriage_return(array_join(ordered_lines, "\n")),
        )
        .select("file", "is_header", validated_text)
    )
    return (
        lines.filter(is_single_line)
        .select("file", "is_header", _strip_carriage_return("text"))
        .union(multiline_records)
    )


def _add_block_running_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Flag the first line of each block and add a running sum of ``odd`` within the block."""
    previous_block_key, carried_count = None, 0
    for batch in filter(len, batches):
        file_paths = batch["file"]
        block_starts = batch["block"].to_numpy()
        quote_parity = batch["odd"].to_numpy()
        block_changed = np.asarray(pc.not_equal(file_paths[1:], file_paths[:-1])) | (
            block_starts[1:] != block_starts[:-1]
        )
        is_block_start = np.append(
            (file_paths[0].as_py(), block_starts[0]) != previous_block_key,
            block_changed,
        )
        running_counts = carried_count + np.cumsum(quote_parity, dtype=np.int64)
        running_counts -= np.maximum.accumulate(
            np.where(is_block_start, running_counts - quote_parity, 0)
        )
        previous_block_key = (file_paths[-1].as_py(), block_starts[-1])
        carried_count = running_counts[-1]
        batch = batch.append_column("opens_block", pa.array(is_block_start))
        yield batch.append_column("odd_in_block", pa.array(running_counts))


def _strip_carriage_return(text: Column | str) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return regexp_replace(text, r"\r\z", "").alias("text")
