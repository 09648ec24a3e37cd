"""Streaming ingestion of raw booking lines into a typed feed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull
from pyspark.sql.streaming import StreamingQuery

from slotwise.schema import CSV_LINES, FEED
from slotwise.sources.deliveries import parse_records, cast_records
from slotwise.sources.store import open_store
from slotwise.streaming.feeds import backfill
from slotwise.streaming.upserts import create_stream_writer


def start_feed_ingest(
    lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each booking record to the feed, or quarantine it if it fails row-level validation.

    Both outputs are partitions of one file sink, so each line is parsed once and written to
    exactly one of them.
    """
    records = parse_records(lines, [FEED]).withColumns(
        {
            "accepted": isnull("fault"),
            "line_text": expr("if(fault IS NULL, NULL, line_text)"),
        }
    )
    typed_df = cast_records(
        records, FEED, keep=["accepted", "fault", "line_text", "line_id"]
    )
    writer = create_stream_writer(typed_df, output_dir, every).partitionBy("accepted")
    return writer.start(f"{output_dir}/records", "parquet")


def read_ingested_feed(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the typed records accepted so far, with their source line and delivery ids."""
    accepted_df = _read_records(spark, output_dir).filter("accepted")
    return accepted_df.select("line_id", "delivery_id", *FEED.columns)


def read_quarantined_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the booking lines quarantined so far, with their rejection reasons."""
    rejected_df = _read_records(spark, output_dir).filter("NOT accepted")
    return rejected_df.selectExpr(
        "line_id", "delivery_id", "fault AS reason", "line_text"
    )


def _read_records(spark: SparkSession, output_dir: str) -> DataFrame:
    metadata_ddl = "accepted boolean, fault string, line_text string, line_id bigint, delivery_id bigint"
    return spark.read.schema(f"{metadata_ddl}, {FEED.ddl}").parquet(
        f"{output_dir}/records"
    )


def run_stream_feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the delivered booking lines into a typed feed table."""
    store = open_store(spark, output_dir, "stream_feed_ingest")
    start_feed_ingest(
        backfill(data_dir, CSV_LINES, store), store.root
    ).awaitTermination()
    return read_ingested_feed(spark, store.root)
