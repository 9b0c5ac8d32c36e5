"""Command-line interface for listing and running plans, and for querying and maintaining a warehouse."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from footfall.collection.raw import recover
from footfall.mart.flow import update_from_archive
from footfall.mart.nearby import create_nearby_view, nearby_days
from footfall.plans.catalog import all_plans
from footfall.plans.options import add_options, get_plan_kwargs
from footfall.plans.views import load_context_feeds
from footfall.session import build_session, scratch_scope
from footfall.sources import tables
from footfall.sources.archive import Archive
from footfall.sources.inputs import Inputs
from footfall.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the subcommand, cleaning up scratch tables after its result is output."""
    arguments = _build_parser().parse_args(argv)
    with scratch_scope():
        arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    session_parser, input_parser, result_parser, warehouse_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    session_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    input_parser.add_argument(
        "--tables", required=True, help="the folder of the input tables"
    )
    result_parser.add_argument(
        "--result",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the warehouse folder"
    )

    parser = argparse.ArgumentParser(
        prog="footfall", description="Foot-traffic analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
            parents=parents,
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_plans)
    plan_subparsers = add_command("run", _run_plan).add_subparsers(
        dest="plan", required=True, metavar="PLAN"
    )
    for name, plan in all_plans().items():
        add_options(
            plan_subparsers.add_parser(
                name,
                description=_get_docstring_summary(plan),
                parents=[session_parser, input_parser, result_parser],
            ),
            plan,
        )
    add_options(
        add_command(
            "update",
            _update_warehouse,
            session_parser,
            input_parser,
            warehouse_parser,
            result_parser,
        ),
        update_from_archive,
    )
    add_options(
        add_command(
            "recover",
            _recover_raw_tables,
            session_parser,
            warehouse_parser,
            result_parser,
        ),
        recover,
    )
    add_command(
        "sql", _run_sql, session_parser, warehouse_parser, result_parser
    ).add_argument("statement")
    add_command("compact", _compact_tables, session_parser, warehouse_parser)
    return parser


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _list_plans(arguments: argparse.Namespace) -> None:
    """List the available plans."""
    for name, plan in all_plans().items():
        print(f"{name:30} {_get_docstring_summary(plan)}")


def _run_plan(arguments: argparse.Namespace) -> None:
    """Run a plan."""
    plan = all_plans()[arguments.plan]
    _write_or_show_result(
        plan(
            build_session(arguments.master),
            arguments.tables,
            **get_plan_kwargs(arguments, plan),
        ),
        arguments,
    )


def _update_warehouse(arguments: argparse.Namespace) -> None:
    """Merge archived payloads for a UTC date range into the warehouse and rebuild the index."""
    warehouse = _open_warehouse(arguments)
    inputs = Inputs(warehouse.spark, arguments.tables)
    update_kwargs = get_plan_kwargs(arguments, update_from_archive)
    _write_or_show_result(
        update_from_archive(
            warehouse, inputs.areas, load_context_feeds(inputs), **update_kwargs
        ),
        arguments,
    )


def _run_sql(arguments: argparse.Namespace) -> None:
    """Run a Spark SQL statement against the warehouse tables and the nearby view."""
    warehouse = _open_warehouse(arguments)
    warehouse.register_views()
    places = warehouse.table(tables.PLACES).read()
    population = warehouse.table(tables.POPULATION).read()
    create_nearby_view(nearby_days(places, population, lazy=True))
    _write_or_show_result(warehouse.spark.sql(arguments.statement), arguments)


def _recover_raw_tables(arguments: argparse.Namespace) -> None:
    """Backfill archived calls missing from the raw tables after an interrupted collector run."""
    warehouse = _open_warehouse(arguments)
    _write_or_show_result(
        recover(warehouse, Archive.of(warehouse), arguments.start, arguments.end),
        arguments,
    )


def _compact_tables(arguments: argparse.Namespace) -> None:
    """Compact small files from incremental loads, and print the superseded and expired folders."""
    warehouse = _open_warehouse(arguments)
    archive = Archive.of(warehouse)
    for folder in (
        *warehouse.compact(),
        *[f"{archive.folder.path}/{hour}" for hour in archive.expired_folders()],
    ):
        print(folder)


def _open_warehouse(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(arguments.master), arguments.warehouse)


def _write_or_show_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.result:
        result.write.parquet(arguments.result)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
