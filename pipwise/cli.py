"""The command line: one command per job, `stream` for the live jobs and `query` for the ready-made questions."""

from __future__ import annotations

import argparse
import logging
import re
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from pipwise.errors import PipwiseError
from pipwise.jobs import (
    analysis,
    audit,
    corrections,
    daily_profit,
    dashboard,
    extra_columns,
    mark_to_market,
    normalize,
    open_book,
    performance,
    restatement,
    risk,
    trade_files,
)
from pipwise.jobs.common import Inputs
from pipwise.queries.catalog import all_queries
from pipwise.runtime import get_spark
from pipwise.schemas import MINIMAL_TRADES, SUPPORTED_PAIRS, TRADES
from pipwise.sources import csv_tables, tables
from pipwise.sources.releases import list_superseded_runs
from pipwise.sources.stored import StoredTable
from pipwise.streaming import alerts, boards, drawdowns, feeds, trades
from pipwise.streaming.trade_files import ingest

Arguments = argparse.Namespace

_PATH_ARG_HELP = {
    "trades": "the trade log: Parquet or headed CSV, a file or a folder",
    "prices": "the price bars: Parquet or headed CSV, a file or a folder",
    "scenarios": "the scenarios: Parquet or headed CSV, a file or a folder",
    "normalized": "a normalized_trades folder written by the normalize command",
    "files": "a folder of delivered trade CSV files",
    "data": "a data folder of Parquet tables",
    "landing": "the folder in which new Parquet files arrive",
    "folder": "a job's output folder, or that of a stored table",
    "output": "the folder to write to",
}

# Each live job with the table whose rows it takes.
_STREAMING_JOBS = {
    "normalize": (trades.normalize, "trade_log"),
    "latest-trades": (trades.keep_latest, "trade_log"),
    "strategy-performance": (boards.strategy_performance, "trade_log"),
    "hourly-pnl": (boards.hourly_pnl, "trade_log"),
    "drawdowns": (drawdowns.monitor, "trade_log"),
    "loss-alerts": (alerts.loss_alerts, "trade_log"),
    "price-kpis": (boards.price_kpis, "price_bars"),
    "scenario-risk": (boards.scenario_risk, "risk_scenarios"),
    "trade-files": (ingest, "source_files"),
}


def _analyze(spark: SparkSession, args: Arguments) -> None:
    """Run audit, normalization, performance and risk, in that order."""
    inputs = Inputs(args.trades, args.prices, args.scenarios)
    releases = analysis.run(
        spark, inputs, args.output, args.strict, args.pairs, args.parquet_log
    )
    print(*(release.folder for release in releases.values()), sep="\n")
    analysis.compute_control_totals(spark, args.output).show(vertical=True)


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Check and profile the three sources."""
    print(
        audit.run(
            spark,
            Inputs(args.trades, args.prices, args.scenarios),
            args.output,
            args.strict,
        ).folder
    )


def _normalize(spark: SparkSession, args: Arguments) -> None:
    """Restate every trade's profit in USD."""
    columns = MINIMAL_TRADES if args.minimal else TRADES
    print(
        normalize.run(
            spark,
            args.trades,
            args.output,
            args.strict,
            args.pairs,
            args.parquet_log,
            columns,
        ).folder
    )


def _normalize_files(spark: SparkSession, args: Arguments) -> None:
    """Restate delivered trade files in USD, setting aside those without the eleven columns that this needs."""
    print(normalize.run_on_delivery(spark, args.files, args.output, args.strict).folder)


def _extra_columns(spark: SparkSession, args: Arguments) -> None:
    """Restate delivered trade files in USD, and report the profit by each of their senders' own columns."""
    print(extra_columns.run(spark, args.files, args.output, args.strict).folder)


def _performance(spark: SparkSession, args: Arguments) -> None:
    """Measure performance and drawdown from a normalized log."""
    print(performance.run(spark, args.normalized, args.output).folder)


def _risk(spark: SparkSession, args: Arguments) -> None:
    """Compute value at risk, expected shortfall and stress sensitivity."""
    print(risk.run(spark, args.scenarios, args.output, args.strict).folder)


def _scenario_range(spark: SparkSession, args: Arguments) -> None:
    """Extract a range of scenario ids with its mean, best and worst profit."""
    print(risk.run_on_range(spark, args.scenarios, args.output, args.ids).folder)


def _open_book(spark: SparkSession, args: Arguments) -> None:
    """Compute the value at risk of the open positions from past hourly moves."""
    log, bars = (
        tables.load(spark, args.data, table) for table in ("trade_log", "price_bars")
    )
    print(open_book.run(log, bars, args.output).folder)


def _mark_to_market(spark: SparkSession, args: Arguments) -> None:
    """Value each strategy's closed and open trades at every day's closing price."""
    log, bars = (
        tables.load(spark, args.data, table) for table in ("trade_log", "price_bars")
    )
    print(mark_to_market.run(log, bars, args.output).folder)


def _restate(spark: SparkSession, args: Arguments) -> None:
    """Restate profit after corrections, and list the trades that they removed and added."""
    log, issued = (
        tables.load(spark, args.data, table)
        for table in ("trade_log", "trade_corrections")
    )
    print(restatement.run(log, issued, args.output).folder)


def _trade_files(spark: SparkSession, args: Arguments) -> None:
    """Go from delivered trade files to performance per pair."""
    print(trade_files.run(spark, args.files, args.output, args.strict).folder)


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Refresh the dashboard's data model."""
    sources = [
        tables.load(spark, args.data, table) for table in dashboard.SOURCE_TABLES
    ]
    print(dashboard.refresh(spark, *sources, args.output).folder)


def _daily_profit(spark: SparkSession, args: Arguments) -> None:
    """Add newly logged trades to the table of daily profit."""
    print(
        daily_profit.refresh(
            tables.load(spark, args.data, "trade_log"), args.output
        ).location
    )


def _corrections(spark: SparkSession, args: Arguments) -> None:
    """Merge new corrections into the stored trade book, storing the log first if there is no book yet."""
    book = corrections.get_or_create_book(
        tables.load(spark, args.data, "trade_log"), args.output
    )
    corrections.merge_pending_corrections(
        book, tables.load(spark, args.data, "trade_corrections")
    )
    print(book.location)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a live job."""
    job, table = _STREAMING_JOBS[args.name]
    inputs = [feeds.watch(spark, args.landing, table, args.files_per_batch)]
    if job is boards.hourly_pnl:
        if not args.sessions:
            raise PipwiseError("hourly-pnl needs --sessions")
        inputs.append(spark.read.parquet(args.sessions))
    options = {"limit_cents": args.limit_cents} if job is alerts.loss_alerts else {}
    job(*inputs, folder=args.output, every=args.every, **options).result().show()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Show the first rows of a ready-made query, or write all of them."""
    result = all_queries()[args.name](spark, args.data)
    if not args.output:
        result.show()
    elif args.format == "parquet":
        result.write.parquet(args.output)
    else:
        csv_tables.write_table(result, args.output)


def _unused(spark: SparkSession, args: Arguments) -> None:
    """List the folders that a job's output or a stored table no longer needs. Nothing is removed."""
    is_table = StoredTable.exists(spark, args.folder)
    folders = (
        StoredTable(spark, args.folder).unused_folders()
        if is_table
        else list_superseded_runs(spark, args.folder)
    )
    for folder in folders:
        print(folder)


def _usd_pair(pair: str) -> str:
    if not re.fullmatch("[A-Z]{3}/USD|USD/[A-Z]{3}", pair):
        raise argparse.ArgumentTypeError(
            f"{pair} is not a pair with USD on one side, such as USD/CHF"
        )
    return pair


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pipwise", description="Trade performance and portfolio risk on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Arguments], None], *locations: str
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        for location in locations:
            options.add_argument(
                f"--{location}", required=True, help=_PATH_ARG_HELP[location]
            )
        return options

    normalizing = command(_analyze, "trades", "prices", "scenarios", "output"), command(
        _normalize, "trades", "output"
    )
    for options in normalizing:
        options.add_argument(
            "--pairs",
            nargs="+",
            type=_usd_pair,
            default=SUPPORTED_PAIRS,
            help="the pairs to accept",
        )
        options.add_argument(
            "--parquet-log",
            action="store_true",
            help="write the normalized log as Parquet, not CSV",
        )
    normalizing[1].add_argument(
        "--minimal",
        action="store_true",
        help="ask only for the eleven columns that are used",
    )
    for options in (
        *normalizing,
        command(_normalize_files, "files", "output"),
        command(_extra_columns, "files", "output"),
        command(_audit, "trades", "prices", "scenarios", "output"),
        command(_risk, "scenarios", "output"),
        command(_trade_files, "files", "output"),
    ):
        options.add_argument(
            "--strict",
            action="store_true",
            help="stop on invalid rows instead of setting them aside",
        )
    command(_performance, "normalized", "output")
    ranged = command(_scenario_range, "scenarios", "output")
    ranged.add_argument(
        "--ids",
        nargs=2,
        type=int,
        metavar=("FROM", "TO"),
        help="by default the middle half",
    )
    for run in (
        _open_book,
        _mark_to_market,
        _restate,
        _dashboard,
        _daily_profit,
        _corrections,
    ):
        command(run, "data", "output")
    command(_unused, "folder")

    stream = command(_stream, "landing", "output")
    stream.add_argument("name", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--every",
        help="keep running, with a batch this often, e.g. '1 minute'; else catch up and end",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="take at most this many new files at a time"
    )
    stream.add_argument("--sessions", help="the session_hours table, for hourly-pnl")
    stream.add_argument(
        "--limit-cents",
        type=int,
        default=alerts.LIMIT_CENTS,
        help="the daily limit, for loss-alerts",
    )

    queries = all_queries()
    query = command(_query, "data")
    query.add_argument("name", choices=queries, metavar="name")
    query.add_argument("--output", help="a new folder for the result")
    query.add_argument(
        "--format",
        choices=("csv", "parquet"),
        default="csv",
        help="the format of the files written",
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "queries:\n" + "\n".join(
        f"  {name:30}{function.__doc__}" for name, function in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a job stopped on its input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pipwise").setLevel(logging.INFO)
    try:
        args.run(get_spark(), args)
    except PipwiseError as error:
        print(f"pipwise: {error}", file=sys.stderr)
        return 1
    return 0
