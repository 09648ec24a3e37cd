"""Register tables and views in the Spark catalog so they can be queried with SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import StructType

from slotwise.functions.arithmetic import MONEY_TYPE
from slotwise.operators.unions import union_by_name
from slotwise.plans import kpis
from slotwise.plans.actions import action_opportunities
from slotwise.plans.cleaning import appointments_clean
from slotwise.plans.fact import slot_fact
from slotwise.plans.view_sql import build_view_definitions
from slotwise.schema import FEED, FEED_DELTA, TABLES, Table, Tables
from slotwise.sources.inputs import read_table, read_tables
from slotwise.sources.store import PARQUET_OPTIONS, Store, open_store
from slotwise.sources.views import LAYERS, publish_view, view_name

DATABASE = "slotwise"

_DESCRIBE_COLUMNS = (
    "column_name, column_position, data_type, is_required, filled_values"
)
_LOSS_COLUMNS = ("revenue_lost", "revenue_leakage")


def create_tables(tables: Tables, store: Store, database: str = DATABASE) -> Tables:
    """Reset ``database``: drop its views and tables, then create and populate the six tables.

    The tables are external, and each run writes them to new directories in ``store``. Dropping
    them therefore deletes no data, and they can be rebuilt from their own previous contents.
    """
    spark = store.spark
    _reset_database(store, database)
    for layer in LAYERS:
        spark.catalog.dropTempView(view_name(layer))

    for table in TABLES:
        name = f"{database}.{table.name}"
        schema = StructType.fromDDL(table.ddl)
        spark.catalog.createTable(
            name, store.reserve(name), "parquet", schema, **PARQUET_OPTIONS
        )
    for table in TABLES:
        tables[table.name].select(table.columns).write.insertInto(
            f"{database}.{table.name}"
        )
    store.commit()
    return Tables(
        **{table.name: spark.table(f"{database}.{table.name}") for table in TABLES}
    )


def publish_database(tables: Tables, store: Store, database: str = DATABASE) -> None:
    """Rebuild ``database`` with the six tables and six persistent views defined over them."""
    create_tables(tables, store, database)
    _create_views(
        store.spark, database, build_view_definitions(_quote_identifier(database))
    )


def publish_outputs(store: Store, database: str = DATABASE) -> None:
    """Reset ``database`` and register the six tables and layers in ``store`` without copying data."""
    _reset_database(store, database)
    for table in TABLES:
        [path], schema = store.folders(table.name), StructType.fromDDL(table.ddl)
        store.spark.catalog.createTable(
            f"{database}.{table.name}", path, "parquet", schema
        )
    layer_paths = {
        layer: _quote_identifier(store.folders(layer)[0]) for layer in LAYERS
    }
    queries = {
        layer: f"SELECT * FROM parquet.{path}" for layer, path in layer_paths.items()
    }
    _create_views(store.spark, database, queries)


def append_to_feed(batch_df: DataFrame, database: str = DATABASE) -> None:
    """Append a batch to the feed table. Sessions that have already read it must refresh it."""
    batch_df.select(FEED.columns).write.insertInto(f"{database}.{FEED.name}")


def describe_database(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Snapshot the control totals of the twelve tables and views, as read from a new session."""
    new_session = spark.newSession()
    # Without nested schema pruning, a slot's IDs and date stay together, so views reuse one shuffle.
    new_session.conf.set("spark.sql.optimizer.nestedSchemaPruning.enabled", "false")
    names = [*(table.name for table in TABLES), *map(view_name, LAYERS)]
    views = [
        name
        for name in names
        if _get_object_type(new_session, f"{database}.{name}") == "VIEW"
    ]
    totals_df = control_totals(
        {name: new_session.table(f"{database}.{name}") for name in names}
    )
    return spark.createDataFrame(totals_df.toArrow()).select(
        col("name").alias("object_name"),
        when(col("name").isin(views), "view").otherwise("table").alias("object_type"),
        *totals_df.columns[1:],
    )


def get_database_name(job_name: str, output_dir: str | None) -> str:
    """Return the target database. Trial runs get their own to avoid replacing production tables."""
    return DATABASE if output_dir else f"{DATABASE}_trial_{job_name}"


def describe_tables(tables: Tables) -> DataFrame:
    """Return the position, data type and non-null count of each column in the six tables."""

    def describe_table(table: Table) -> DataFrame:
        column_structs = ", ".join(
            f"('{name}', {position}, '{data_type}', {table.field(name).required}, count({name}))"
            for position, (name, data_type) in enumerate(
                tables[table.name].dtypes, start=1
            )
        )
        return (
            tables[table.name]
            .selectExpr(f"array({column_structs}) AS columns")
            .selectExpr(
                f"'{table.name}' AS table_name",
                f"inline(columns) AS ({_DESCRIBE_COLUMNS})",
            )
        )

    return union_by_name(map(describe_table, TABLES))


def register_views(tables: Tables) -> dict[str, DataFrame]:
    """Create or replace the session's six reporting views and return them keyed by name."""
    fact_df = slot_fact(tables)
    layers = {
        "appointments_clean": appointments_clean(tables),
        "slot_fact": fact_df,
        "monthly_kpis": kpis.monthly_kpis(fact_df),
        "specialty_performance": kpis.specialty_performance(fact_df),
        "clinic_performance": kpis.clinic_performance(fact_df),
        "action_opportunities": action_opportunities(fact_df),
    }
    return {view_name(layer): publish_view(layer, df) for layer, df in layers.items()}


def control_totals(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return each result's ``name``, row count, columns and lost revenue. Revenues must reconcile."""

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        revenue_expr = next(
            (column for column in _LOSS_COLUMNS if column in df.columns), "NULL"
        )
        return df.agg(
            lit(name).alias("name"),
            expr("count(*) AS row_count"),
            lit(",".join(df.columns)).alias("column_names"),
            expr(f"CAST(sum({revenue_expr}) AS {MONEY_TYPE}) AS revenue_total"),
        )

    return union_by_name(compute_totals(*result) for result in results.items())


def _reset_database(store: Store, database: str) -> None:
    """Create the database if needed and drop the twelve tables and views if they exist."""
    spark = store.spark
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?", [database, store.root]
    )
    for name in reversed([*(table.name for table in TABLES), *map(view_name, LAYERS)]):
        if spark.catalog.tableExists(qualified_name := f"{database}.{name}"):
            spark.sql(
                f"DROP {_get_object_type(spark, qualified_name)} IDENTIFIER(?)",
                [qualified_name],
            )


def _create_views(
    spark: SparkSession, database: str, queries: Mapping[str, str]
) -> None:
    for layer, query in queries.items():
        spark.sql(
            f"CREATE VIEW {_quote_identifier(database)}.{view_name(layer)} AS {query}"
        )


def _get_object_type(spark: SparkSession, name: str) -> str:
    return "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def run_create_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reset the database, populate its six tables and describe their columns."""
    database = get_database_name("create_tables", output_dir)
    store = open_store(spark, output_dir, "create_tables")
    return describe_tables(create_tables(read_tables(spark, data_dir), store, database))


def run_publish_database(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish tables and persistent views; return control totals before and after the next batch."""
    database = get_database_name("publish_database", output_dir)
    store = open_store(spark, output_dir, "publish_database")
    publish_database(read_tables(spark, data_dir), store, database)
    phase_totals = {"loaded": describe_database(spark, database)}
    append_to_feed(read_table(spark, data_dir, FEED_DELTA), database)
    phase_totals["appended"] = describe_database(spark, database)
    return union_by_name(
        df.select(lit(phase).alias("phase"), "*") for phase, df in phase_totals.items()
    )


def run_register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six reporting views and return their control totals."""
    views = {
        name: spark.table(name) for name in register_views(read_tables(spark, data_dir))
    }
    return control_totals(views).withColumnRenamed("name", "view_name")
