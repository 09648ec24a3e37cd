"""Command-line interface: list queries, run a query, or execute SQL against stored outputs."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from slotwise import jobs, models, plans, streaming
from slotwise.session import build_session
from slotwise.sources.keyed import read_current_tables
from slotwise.sources.store import Store, open_store
from slotwise.sources.views import LAYERS, publish_view

QUERY_PACKAGES = (plans, jobs, streaming, models)


def discover_queries(
    packages: Sequence[ModuleType] = QUERY_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the ``run_<name>`` functions in ``packages`` that accept ``data_dir``, keyed by name."""
    queries = {}
    for package in packages:
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                if (
                    name.startswith("run_")
                    and "data_dir" in inspect.signature(member).parameters
                ):
                    queries[name.removeprefix("run_")] = member
    return dict(sorted(queries.items()))


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = QUERY_PACKAGES
) -> None:
    """Run the command in ``argv`` using the queries discovered in ``packages``."""
    queries = discover_queries(packages)
    parser = _build_parser(list(queries))
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("slotwise").setLevel(logging.INFO)

    if args.command == "list":
        for name, query_fn in queries.items():
            print(f"{name:34}{inspect.getdoc(query_fn).splitlines()[0]}")
    elif args.command == "run":
        query_fn = queries[args.query]
        options = {
            name: vars(args)[name] for name in ("as_of", "year") if vars(args)[name]
        }
        for name in options.keys() - inspect.signature(query_fn).parameters.keys():
            parser.error(f"{args.query} takes no --{name.replace('_', '-')}")
        _run_query(query_fn, args, options).show(args.show, truncate=False)
    elif args.command == "sql":
        _execute_sql(args).show(args.show, truncate=False)
    else:
        for path in Store(build_session(args.master), args.store).superseded_folders():
            print(path)


def _run_query(
    query_fn: Callable[..., DataFrame], args: argparse.Namespace, options: dict
) -> DataFrame:
    spark = build_session(args.master)
    if "output_dir" in inspect.signature(query_fn).parameters:
        return query_fn(spark, args.data, output_dir=args.output, **options)
    result_df = query_fn(spark, args.data, **options)
    if args.output:
        return open_store(spark, args.output, "queries").save(args.query, result_df)
    return result_df


def _execute_sql(args: argparse.Namespace) -> DataFrame:
    store = Store(build_session(args.master), args.store)
    for name, df in read_current_tables(store).items():
        df.createOrReplaceTempView(name)
        if name in LAYERS:
            publish_view(name, df)
    return store.spark.sql(args.statement)


def _build_parser(query_names: list[str]) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    common_parser.add_argument(
        "--show", type=int, default=25, metavar="ROWS", help="rows to print"
    )

    parser = argparse.ArgumentParser(prog="slotwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every query")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one query or job"
    )
    run_parser.add_argument("query", choices=query_names, metavar="QUERY")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument("--output", help="folder to store the result in")
    run_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="first day that counts as the future"
    )
    run_parser.add_argument("--year", type=int, help="year to plan slots for")

    sql_parser = subparsers.add_parser(
        "sql", parents=[common_parser], help="query stored outputs by their names"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--store", required=True, help="the --output folder of earlier runs"
    )

    superseded_parser = subparsers.add_parser(
        "superseded", parents=[common_parser], help="list folders no longer in use"
    )
    superseded_parser.add_argument(
        "--store", required=True, help="the --output folder of earlier runs"
    )
    return parser
