"""Tests that each query with a reference SQL statement returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from slotwise.cli import discover_queries
from slotwise.plain_sql import find_sql_files
from tests.networks import make_edge_case_network
from tests.support import (
    INPUT_TABLES,
    RESULT_SHAPES,
    assert_has_shape,
    assert_matches_sql,
    settings,
    run_reference_sql,
    write_tables,
)

QUERIES = discover_queries()
QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if name in find_sql_files()]

# Maps each variant of the edge-case network to the tables it leaves empty.
EMPTY_TABLES_BY_SCENARIO = {
    "whole": (),
    "no_feed": ("appointments_raw",),
    "no_slots": ("slots",),
    "nothing": tuple(table.name for table in INPUT_TABLES),
}


@pytest.fixture(scope="module", params=EMPTY_TABLES_BY_SCENARIO)
def comparisons(spark, request, tmp_path_factory):
    """Return a comparison future per query for one scenario. Small jobs run faster concurrently."""
    network = make_edge_case_network() | dict.fromkeys(
        EMPTY_TABLES_BY_SCENARIO[request.param], []
    )
    input_dir = write_tables(tmp_path_factory.mktemp(request.param), network)

    def compare_with_reference(name):
        result_df = QUERIES[name](spark, input_dir)
        rows = assert_matches_sql(result_df, name, input_dir)
        if name in RESULT_SHAPES:
            assert_has_shape(result_df, rows, name)

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(compare_with_reference, name)
            for name in QUERIES_WITH_REFERENCE_SQL
        }


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_every_reference_query_returns_rows_for_edge_case_data(awkward_dir):
    assert [
        name
        for name in QUERIES_WITH_REFERENCE_SQL
        if not run_reference_sql(name, awkward_dir).num_rows
    ] == []
    assert set(
        run_reference_sql("save_tables", awkward_dir)["committed"].to_pylist()
    ) == {True, False}


@pytest.mark.parametrize(
    "name",
    [
        "appointments_clean",
        "monthly_kpis",
        "action_opportunities",
        "quarantine_bad_records",
    ],
)
def test_query_matches_reference_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), name, sample_dir)


@pytest.mark.parametrize(
    "name", ["monthly_kpis", "check_column_domains", "rebooking_chains"]
)
def test_results_are_independent_of_session_settings(spark, awkward_dir, name):
    conf_overrides = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    with settings(spark, conf_overrides):
        assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)
