"""The command line: `python -m hazeline COMMAND`, or `spark-submit hazeline/__main__.py COMMAND`."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from hazeline.catalog import get_named_queries
from hazeline.functions.times import utc_now
from hazeline.plans import maintenance, seals
from hazeline.plans.load import LoadOptions
from hazeline.plans.nightly import (
    DEFAULT_RUN_OPTIONS,
    RunOptions,
    nightly_run_id,
    run_nightly,
)
from hazeline.plans.publish import publish
from hazeline.plans.reconcile import reconcile
from hazeline.plans.transform import DailyMode, transform_recent
from hazeline.plans.verify import check_integrity
from hazeline.reports.dashboard import Dashboard
from hazeline.reports.filters import Filters
from hazeline.rules import CATEGORIES, CLEAN, DEFAULT_RULES, Rules
from hazeline.session import build_session
from hazeline.sources.jdbc import SETTING_PREFIX, Database, write_jdbc_table
from hazeline.sources.sample import write_sample
from hazeline.sources.sql import run_query
from hazeline.sources.store import Store
from hazeline.streaming.ingest import ingest_stream
from hazeline.streaming.sinks import Progress


def _nightly(args: Namespace) -> None:
    """Load a folder of CSV files, transform and verify. Repeat the call to restart a failed run."""
    run_id = args.run_id or nightly_run_id(args.run_time)
    options = _build_run_options(args, strict=args.strict)
    _print_metrics(
        run_nightly(_open_store(args), args.inbox, args.run_time, run_id, options)
    )


def _watch(args: Namespace) -> None:
    """Load and transform each CSV file as it arrives in a folder."""
    progress = Progress(
        args.checkpoint, timedelta(seconds=args.every) if args.every else None
    )
    ingest_stream(
        _open_store(args), args.inbox, progress, _build_run_options(args, verify=False)
    ).awaitTermination()


def _transform(args: Namespace) -> None:
    """Clean recently loaded raw rows into the analytics and daily tables."""
    lookback = None if args.catch_up else timedelta(hours=args.lookback_hours)
    _print_metrics(
        asdict(
            transform_recent(
                _open_store(args), args.run_time, lookback, _build_rules(args)
            )
        )
    )


def _verify(args: Namespace) -> None:
    """Count the tables and their missing values; fail if raw is empty."""
    store = _open_store(args)
    _print_metrics(
        check_integrity(
            store.raw.read(), store.analytics.read(), args.strict, store.daily.read()
        )
    )


def _seal(args: Namespace) -> None:
    """Fail if a sealed load of the raw table has changed; otherwise seal the loads since the last call."""
    _print_metrics(
        {"loads_sealed": seals.verify_and_record_checksums(_open_store(args))}
    )


def _reprocess(args: Namespace) -> None:
    """Rebuild, under the given rules, every date that a window of loads touched."""
    window = (args.loaded_from, args.loaded_to)
    _print_metrics(
        asdict(
            maintenance.reprocess(
                _open_store(args), *window, args.run_time, _build_rules(args)
            )
        )
    )


def _reconcile(args: Namespace) -> None:
    """Hold analytics and daily against raw, and rebuild the dates that are wrong."""
    findings = reconcile(_open_store(args), args.run_time, _build_rules(args))
    _write_or_show(findings.filter("repaired").orderBy("measurement_date"), args)


def _merge(args: Namespace) -> None:
    """Merge the small files that late readings have added to old dates of raw and analytics."""
    store = _open_store(args)
    _print_metrics(
        {
            name: len(getattr(store, name).merge_small_files().partitions)
            for name in ("raw", "analytics")
        }
    )


def _summarize(args: Namespace) -> None:
    """Store daily totals that spare the dashboard its scan; later runs keep them up to date."""
    _print_metrics({"sums": maintenance.build_sums(_open_store(args))})


def _dashboard(args: Namespace) -> None:
    """Show the dashboard's six result sets, and optionally export its detail rows."""
    filters = Filters(
        args.start,
        args.end,
        args.station,
        args.category,
        (CLEAN,) if args.clean_only else (),
    )
    dashboard = Dashboard.of_store(_open_store(args), filters)
    for name, panel in dashboard.result_sets().items():
        print(name)
        panel.show(args.rows, truncate=False)
    if args.export:
        print(dashboard.export_detail(args.export, utc_now()))


def _sql(args: Namespace) -> None:
    """Run SQL over the store's tables, with values for its ? markers."""
    store = _open_store(args)
    _write_or_show(
        run_query(store.spark, args.statement, args.values, store.sql_tables()), args
    )


def _publish(args: Namespace) -> None:
    """Bring raw, analytics and daily up to date in the database that the session's settings name."""
    store = _open_store(args)
    _print_metrics(asdict(publish(store, _get_database(store))))


def _copy(args: Namespace) -> None:
    """Copy one of the store's tables to a new table of the database that the session's settings name."""
    store = _open_store(args)
    write_jdbc_table(
        getattr(store, args.table).read(), _get_database(store), args.target
    )


def _query(args: Namespace) -> None:
    """Run a named query over a data set."""
    _write_or_show(
        get_named_queries()[args.name](build_session(args.master), args.data_dir), args
    )


def _queries(args: Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


def _sample(args: Namespace) -> None:
    """Write demonstration readings as CSV files to a new folder."""
    write_sample(build_session(args.master), args.inbox, args.count)


def _open_store(args: Namespace) -> Store:
    return Store.at(build_session(args.master), args.store)


def _get_database(store: Store) -> Database:
    database = Database.configured(store.spark)
    if database is None:
        raise SystemExit(f"Set {SETTING_PREFIX}url to the database's JDBC address.")
    return database


def _build_rules(args: Namespace) -> Rules:
    return Rules(
        tuple(args.bounds),
        args.pm10_max,
        args.pm25_max,
        None if args.keep_missing else 0.0,
    )


def _build_run_options(args: Namespace, **choices: bool) -> RunOptions:
    load = LoadOptions(tuple(args.time_format), args.keep_original, args.nulls_equal)
    return RunOptions(
        _build_rules(args), load, args.daily, retries=args.retries, **choices
    )


def _print_metrics(figures: dict) -> None:
    print(json.dumps(figures))


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _add_store(parser: ArgumentParser) -> None:
    parser.add_argument("--store", required=True, help="root folder of the tables")


def _add_run_time(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="default: now, in UTC",
    )


def _add_rules(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--bounds",
        type=float,
        nargs=5,
        default=DEFAULT_RULES.bounds,
        help="top PM2.5 of levels 1-5",
    )
    parser.add_argument(
        "--pm10-max",
        type=float,
        default=DEFAULT_RULES.pm10_max,
        help="outlier limit for PM10",
    )
    parser.add_argument(
        "--pm25-max",
        type=float,
        default=DEFAULT_RULES.pm25_max,
        help="outlier limit for PM2.5",
    )
    parser.add_argument(
        "--keep-missing",
        action="store_true",
        help="don't count a missing pollutant as 0",
    )


def _add_loading(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--inbox", required=True, help="folder of the delivered CSV files"
    )
    parser.add_argument(
        "--daily", type=DailyMode, choices=list(DailyMode), default=DailyMode.REFRESH
    )
    parser.add_argument(
        "--time-format",
        action="append",
        default=[],
        help="a further Spark datetime pattern",
    )
    parser.add_argument(
        "--keep-original", action="store_true", help="store a JSON copy of each record"
    )
    parser.add_argument(
        "--nulls-equal",
        action="store_true",
        help="also skip repeats that lack a pollutant",
    )
    parser.add_argument(
        "--retries",
        type=int,
        default=DEFAULT_RUN_OPTIONS.retries,
        help="per failed task",
    )


def _add_rows(parser: ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")


def _add_output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="hazeline", description="Load, clean and analyse air-quality readings."
    )
    parser.add_argument(
        "--master", help="Spark master; default: that of spark-submit, or this machine"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[Namespace], None], *options: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        own = commands.add_parser(
            action.__name__.removeprefix("_"),
            help=action.__doc__,
            description=action.__doc__,
        )
        own.set_defaults(action=action)
        for add in options:
            add(own)
        return own

    nightly = command(_nightly, _add_store, _add_loading, _add_run_time, _add_rules)
    nightly.add_argument("--run-id", help="default: nightly_<date of the run time>")
    nightly.add_argument(
        "--strict",
        action="store_true",
        help="also fail if analytics is empty or daily disagrees",
    )

    watch = command(_watch, _add_store, _add_loading, _add_rules)
    watch.add_argument(
        "--checkpoint", required=True, help="shared folder for the stream's progress"
    )
    watch.add_argument(
        "--every",
        type=float,
        help="seconds between batches; default: stop once caught up",
    )

    transform = command(_transform, _add_store, _add_run_time, _add_rules)
    transform.add_argument("--lookback-hours", type=float, default=24)
    transform.add_argument(
        "--catch-up", action="store_true", help="take all rows loaded by the run time"
    )

    verify = command(_verify, _add_store)
    verify.add_argument(
        "--strict",
        action="store_true",
        help="also fail if analytics is empty or daily disagrees",
    )

    command(_seal, _add_store)

    reprocess = command(_reprocess, _add_store, _add_run_time, _add_rules)
    reprocess.add_argument("--loaded-from", type=date.fromisoformat, required=True)
    reprocess.add_argument("--loaded-to", type=date.fromisoformat, required=True)

    command(_reconcile, _add_store, _add_run_time, _add_rules, _add_rows, _add_output)
    command(_merge, _add_store)
    command(_summarize, _add_store)

    dashboard = command(_dashboard, _add_store, _add_rows)
    dashboard.add_argument(
        "--start", type=date.fromisoformat, help="default: seven days before the end"
    )
    dashboard.add_argument("--end", type=date.fromisoformat, help="default: today")
    dashboard.add_argument("--station", help="a station code; default: all")
    dashboard.add_argument(
        "--category",
        action="append",
        choices=CATEGORIES,
        default=[],
        help="default: all",
    )
    dashboard.add_argument(
        "--clean-only",
        action="store_true",
        help="leave out incomplete and outlying readings",
    )
    dashboard.add_argument(
        "--export", help="folder for the CSV file of the detail rows"
    )

    sql = command(_sql, _add_store, _add_rows, _add_output)
    sql.add_argument("statement")
    sql.add_argument("values", nargs="*")

    command(_publish, _add_store)

    copy = command(_copy, _add_store)
    copy.add_argument("table", choices=("raw", "analytics", "daily", "audit"))
    copy.add_argument("target", help="name of the new database table")

    query = command(_query, _add_rows, _add_output)
    query.add_argument("name", choices=list(get_named_queries()), metavar="name")
    query.add_argument("data_dir")

    command(_queries)

    sample = command(_sample)
    sample.add_argument("inbox")
    sample.add_argument("--count", type=int, default=100)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A job that fails raises, so the process ends with an error status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hazeline").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.action(args)
