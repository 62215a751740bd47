"""Build, refresh and query a ball-by-ball cricket warehouse."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wicketworks import schema
from wicketworks.catalog import all_queries
from wicketworks.functions.variants import NULL_TOKENS
from wicketworks.options import ReadOptions
from wicketworks.plans import build, violations
from wicketworks.session import create_session
from wicketworks.sources.extract import export
from wicketworks.sources.landing import MATCH_FOLDER, LandingZone
from wicketworks.sources.warehouse import Warehouse
from wicketworks.streaming import refresh, runner


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.action(options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wicketworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    read_args, warehouse_args, output_args = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    read_args.add_argument(
        "--null-tokens",
        nargs="*",
        default=NULL_TOKENS,
        help="the strings that mean no value",
    )
    read_args.add_argument(
        "--match-id",
        help="an SQL expression over info.match_type_number and info.match_type",
    )
    landing_args = ArgumentParser(add_help=False, parents=[read_args])
    landing_args.add_argument("landing", help="the root of the landing area")
    landing_args.add_argument(
        "--prefix",
        default=MATCH_FOLDER,
        help="where the match files are (default: %(default)s)",
    )
    warehouse_args.add_argument("warehouse", help="the root of the warehouse")
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--rows",
        type=int,
        default=20,
        help="rows to print without --output (default: %(default)s)",
    )

    add_command("build", _build, landing_args, warehouse_args)
    add_command("top-up", _top_up, landing_args, warehouse_args)
    refresh_parser = add_command("refresh", _refresh, landing_args, warehouse_args)
    refresh_parser.add_argument(
        "--every",
        default=runner.REFRESH_INTERVAL,
        help="how often to look (default: %(default)s)",
    )
    refresh_parser.add_argument(
        "--until-drained", action="store_true", help="load what is there, then stop"
    )
    refresh_parser.add_argument("--max-files-per-batch", type=int)
    add_command("revise", _revise, warehouse_args, read_args, output_args)
    add_command("audit", _audit, warehouse_args, output_args)
    add_command("compact", _compact, warehouse_args)
    add_command("export", _export, landing_args, warehouse_args).add_argument(
        "extract", help="a new folder"
    )
    add_command("sql", _sql, warehouse_args, output_args).add_argument("statement")
    add_command("list", _list)
    run_parser = add_command("run", _run, output_args)
    run_parser.add_argument(
        "query", choices=all_queries(), metavar="query", help="a name that `list` shows"
    )
    run_parser.add_argument("tables", help="a warehouse or an extract")
    return parser


def _build(options: Namespace) -> None:
    """Rebuild every table from the files in the landing zone."""
    build.build_warehouse(_open_landing(options), _open_warehouse(options))


def _top_up(options: Namespace) -> None:
    """Incrementally load new and modified files in one batch."""
    build.load_warehouse_incrementally(_open_landing(options), _open_warehouse(options))


def _refresh(options: Namespace) -> None:
    """Watch the landing zone and keep every table up to date."""
    trigger_interval = None if options.until_drained else options.every
    runner.await_queries(
        refresh.refresh_warehouse(
            _open_landing(options),
            _open_warehouse(options),
            trigger_interval,
            options.max_files_per_batch,
        )
    )


def _revise(options: Namespace) -> None:
    """Replace re-sent matches with their latest revisions, and list them."""
    _write_or_show(
        build.apply_revisions(
            _open_warehouse(options), _build_read_options(options)
        ).filter("change <> 'kept'"),
        options,
    )


def _audit(options: Namespace) -> None:
    """Check all declared constraints, and record the violations."""
    warehouse = _open_warehouse(options)
    violations.record_violations(
        warehouse, (schema.MATCH_RAW, *schema.CLEAN_TABLES, *schema.STAR_TABLES)
    )
    _write_or_show(warehouse.read(schema.CONSTRAINT_VIOLATIONS), options)


def _compact(options: Namespace) -> None:
    """Compact each table into a single part, and print the superseded folders."""
    warehouse = _open_warehouse(options)
    for table in schema.WAREHOUSE_TABLES:
        warehouse.compact(table)
        for folder in warehouse.superseded(table):
            print(folder)


def _export(options: Namespace) -> None:
    """Export an extract for replaying loads and running queries elsewhere."""
    export(_open_landing(options), _open_warehouse(options), options.extract)


def _sql(options: Namespace) -> None:
    """Run Spark SQL over the warehouse's tables."""
    warehouse = _open_warehouse(options)
    warehouse.create_views(schema.WAREHOUSE_TABLES)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _list(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{query.package:<10} {name:<27} {query.purpose}")


def _run(options: Namespace) -> None:
    """Run a built-in query."""
    _write_or_show(
        all_queries()[options.query].run(create_session(), options.tables), options
    )


def _open_landing(options: Namespace) -> LandingZone:
    return LandingZone(
        create_session(), options.landing, options.prefix, _build_read_options(options)
    )


def _build_read_options(options: Namespace) -> ReadOptions:
    return ReadOptions(options.null_tokens, options.match_id)


def _open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(create_session(), options.warehouse)


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=40)
