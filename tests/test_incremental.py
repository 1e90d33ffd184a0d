"""Test that stored tables, incremental jobs and streams never lose or duplicate rows, wherever they are interrupted."""

from contextlib import contextmanager
from datetime import timedelta
from functools import partial
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pipwise import cli
from pipwise.errors import MissingSourceError
from pipwise.jobs import corrections, daily_profit
from pipwise.operators.versions import drop_cancelled_trades
from pipwise.queries.catalog import sql_definitions
from pipwise.runtime import run_concurrently
from pipwise.schemas import TRADES
from pipwise.sources import tables
from pipwise.sources.stored import StoredTable
from pipwise.streaming import alerts, boards, drawdowns, feeds, trade_files, trades
from tests import made_up
from tests.helpers import assert_same_table, run_sql, sorted_tuples
from tests.made_up import (
    START_TIME,
    make_bar,
    csv_text,
    make_delivered_file,
    make_df,
    make_scenario,
    make_trade,
)

DAY = 24 * 60


class Stopped(Exception):
    pass


@contextmanager
def stopping(when, table=""):
    """Inject a failure just 'before' or 'after' each commit to a table whose location ends with `table`."""
    original_commit = StoredTable._commit

    def commit_with_failure(self, layers, position):
        is_target = self.location.endswith(table)
        if when == "after" or not is_target:
            original_commit(self, layers, position)
        if is_target:
            raise Stopped

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_commit", commit_with_failure)
        yield


def count_rows_written(directory):
    return sum(
        pq.read_metadata(file).num_rows
        for file in directory.glob("**/data-*/*/*.parquet")
    )


def test_upsert_writes_only_changed_rows_and_keeps_latest_version(spark, tmp_path):
    def make_labeled_df(id_range, label):
        return spark.range(*id_range).selectExpr(
            "string(id) AS name", f"concat('{label}', sha2(string(id), 256)) AS label"
        )

    with pytest.raises(MissingSourceError):
        StoredTable(spark, str(tmp_path))
    table = StoredTable.open_or_create(
        spark, str(tmp_path), "name string, label string", ["name"]
    )
    table.append(make_labeled_df((0, 1000), "old"))
    table.append(make_labeled_df((999, 1001), "new").coalesce(1))
    reopened = StoredTable(spark, str(tmp_path))
    labels_df = reopened.read().selectExpr("left(label, 3) AS age")
    assert sorted_tuples(labels_df.groupBy("age").count()) == [("new", 2), ("old", 999)]
    assert (count_rows_written(tmp_path), reopened.unused_folders()) == (1002, [])
    table.append(make_labeled_df((0, 1), "new"))
    with pytest.raises(FileExistsError):
        reopened.append(make_labeled_df((0, 1), "stale"))


@pytest.mark.parametrize("keys", [["id"], []])
def test_compaction_merges_small_layers_without_rewriting_large_layer(
    spark, tmp_path, monkeypatch, keys
):
    monkeypatch.setattr("pipwise.sources.stored.MAX_LAYERS", 3)
    table = StoredTable.open_or_create(
        spark, str(tmp_path), "id bigint, batch int", keys
    )
    table.append(spark.range(10_000).selectExpr("id", "0 AS batch"), 0)
    for position in (1, 2, 2, 3):
        table.append(
            spark.range(1, numPartitions=1).selectExpr("id", f"{position} AS batch"),
            position,
        )
    assert (
        sorted_tuples(table.read().filter("id = 0"), "batch")
        == [(0,), (1,), (2,), (3,)][3 if keys else 0 :]
    )
    assert (len(table.unused_folders()), count_rows_written(tmp_path)) == (
        3,
        10_004 if keys else 10_006,
    )


def test_rows_at_high_watermark_are_counted_once(spark, tmp_path):
    at_watermark = {"logged_at": START_TIME + timedelta(days=3)}
    rows = [
        make_trade(1, 1),
        make_trade(2, 10, **at_watermark),
        make_trade(3, 100, **at_watermark),
        make_trade(4, 1000, minute=4 * DAY),
    ]
    rows = [
        row | {"correction_id": row["trade_id"], "is_cancelled": False} for row in rows
    ]
    book = corrections.get_or_create_book(
        make_df(spark, "trade_log", []), str(tmp_path / "book")
    )
    for num_rows in (2, 3, 3, 4):
        daily_table = daily_profit.refresh(
            make_df(spark, "trade_log", rows[:num_rows]), str(tmp_path / "days")
        )
        corrections.merge_pending_corrections(
            book, make_df(spark, "trade_corrections", rows[:num_rows])
        )
        assert book.read().count() == num_rows
    assert sorted_tuples(daily_table.read().drop(*daily_profit.GROUP_KEYS)) == [
        (1, 1, 0, 0, -1000, 1000),
        (3, 3, 0, 0, -111, 111),
    ]


def test_daily_refresh_updates_only_partitions_with_late_trades(spark, tmp_path):
    late_trade = make_trade(3, 100, logged_at=START_TIME + timedelta(days=20))
    log_df = make_df(
        spark,
        "trade_log",
        [make_trade(1, 1), make_trade(2, 10, minute=DAY), late_trade],
    )
    second_day_files = (
        daily_profit.refresh(log_df, str(tmp_path), START_TIME + timedelta(days=1))
        .read(["2024-03-11"])
        .inputFiles()
    )
    for when in ("before", "after"):
        with stopping(when), pytest.raises(Stopped):
            daily_profit.refresh(log_df, str(tmp_path))
    table = daily_profit.refresh(log_df, str(tmp_path))
    assert sorted_tuples(table.read(), "total_trades", "net_pnl_usd") == [
        (1, 10),
        (2, 101),
    ]
    assert table.read(["2024-03-11"]).inputFiles() == second_day_files != []


def test_merge_corrections_handles_late_duplicate_and_interrupted_batches(
    spark, tmp_path
):
    def make_batch(*specs):
        rows = [
            make_trade(
                trade_id,
                net or 0,
                correction_id=correction_id,
                is_cancelled=net is None,
            )
            for correction_id, trade_id, net in specs
        ]
        return make_df(spark, "trade_corrections", rows)

    def open_book():
        return corrections.get_or_create_book(log_df, str(tmp_path))

    log_df = make_df(
        spark,
        "trade_log",
        [make_trade(1), make_trade(1), make_trade(2), make_trade(8), make_trade(None)],
    )
    newer_df = make_batch((5, 1, None), (6, 2, 60), (7, 4, 70))
    older_df = make_batch((3, 1, 30), (4, 2, 40))
    book = open_book()
    with stopping("before"), pytest.raises(Stopped):
        corrections.merge_corrections(book, newer_df)
    for batch_df in (newer_df, older_df, older_df):
        corrections.merge_corrections(open_book(), batch_df)
    active_trades = sorted_tuples(
        drop_cancelled_trades(open_book().read()),
        "trade_id",
        "commission",
        "correction_id",
    )
    assert active_trades == [
        (2, -60, 6),
        (4, -70, 7),
        (8, -10, None),
        (None, -10, None),
    ]


def test_merge_pending_corrections_applies_only_new_corrections(spark, tmp_path):
    correction_rows = [
        make_trade(1, net, minute=net, correction_id=net, is_cancelled=False)
        for net in (1, 2)
    ]
    book = corrections.get_or_create_book(
        make_df(spark, "trade_log", [make_trade(1)]), str(tmp_path)
    )
    for available_rows in (correction_rows[:1], correction_rows[:1], correction_rows):
        corrections.merge_pending_corrections(
            book, make_df(spark, "trade_corrections", available_rows)
        )
    assert sorted_tuples(drop_cancelled_trades(book.read()), "correction_id") == [(2,)]
    assert count_rows_written(tmp_path) == 3


# Two batches per table. Rows in the second sort before, fall between or share keys with rows in the first.
WELL_FORMED_CSV = csv_text(TRADES, [make_trade(1, 5), make_trade(2, pnl="tbd")])
DELIVERIES = {
    "trade_log": (
        [
            make_trade(1, 10),
            make_trade(2, -4, 9 * DAY),
            make_trade(3, 7, 20 * DAY),
            make_trade(4, 1, strategy_name="Other"),
            make_trade(None),
        ],
        [
            make_trade(5, -3e3, 5),
            make_trade(2, 3, 8 * DAY),
            make_trade(1, 10),
            make_trade(6, exit_time=None),
            make_trade(None, direction="?"),
        ],
    ),
    "price_bars": (
        [make_bar(5, 1.5), make_bar(1, feed_id=2**20)],
        [make_bar(1, 9.0), make_bar(5, 1.25), make_bar(2, feed_id=3)],
    ),
    "risk_scenarios": (
        [make_scenario(1, 5, (0.01, 0, 0)), make_scenario(2, 1, run_id=2**20)],
        [make_scenario(3, -5, (0.03, 0, 0)), make_scenario(4, 0, (0.02, 0, 0))],
    ),
    "source_files": (
        [
            make_delivered_file(5, WELL_FORMED_CSV, name="a"),
            make_delivered_file(6, "TradeID\n1\n"),
        ],
        [
            make_delivered_file(1, WELL_FORMED_CSV, name="a"),
            make_delivered_file(7, WELL_FORMED_CSV, name="b"),
            make_delivered_file(8, WELL_FORMED_CSV, name="b"),
        ],
    ),
}
STREAMING_JOBS = {
    "stream_normalize_trades": (trades.normalize, "trade_log"),
    "stream_latest_trades": (trades.keep_latest, "trade_log"),
    "stream_strategy_performance": (boards.strategy_performance, "trade_log"),
    "stream_hourly_pnl": (boards.hourly_pnl, "trade_log"),
    "stream_drawdown_monitor": (drawdowns.monitor, "trade_log"),
    "stream_loss_alerts": (alerts.loss_alerts, "trade_log"),
    "stream_price_kpis": (boards.price_kpis, "price_bars"),
    "stream_scenario_risk": (boards.scenario_risk, "risk_scenarios"),
    "stream_trade_files": (trade_files.ingest, "source_files"),
}


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory):
    """Resume all streams after failing their second batch before, then after, commit. Return the directory and results."""
    base_dir = tmp_path_factory.mktemp("live")
    sessions = [{"session_name": "Early", "open_hour": 0, "close_hour": 2}]
    made_up.write_data_dir(
        base_dir,
        session_hours=sessions,
        **{table: a + b for table, (a, b) in DELIVERIES.items()},
    )

    def write_batch(batch_id):
        for table, batches in DELIVERIES.items():
            made_up.write_table_file(
                base_dir / "landing" / table / f"{batch_id}.parquet",
                table,
                batches[batch_id],
            )

    def run_job(name):
        job, table = STREAMING_JOBS[name]
        extra_args = (
            [tables.load(spark, base_dir, "session_hours")]
            if job is boards.hourly_pnl
            else []
        )
        try:
            return job(
                feeds.watch(spark, base_dir / "landing" / table, table),
                *extra_args,
                str(base_dir / name),
            ).result()
        except StreamingQueryException as error:
            assert "Stopped" in str(error)
            return None

    def run_all_jobs():
        return run_concurrently(
            spark, **{name: partial(run_job, name) for name in STREAMING_JOBS}
        )

    write_batch(0)
    run_all_jobs()
    write_batch(1)
    for when in ("before", "after"):
        with stopping(when, "/table"):
            assert [
                name for name, result in run_all_jobs().items() if result is not None
            ] == ["stream_normalize_trades"]
    return base_dir, run_all_jobs()


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_resumed_stream_matches_batch_result(resumed, name):
    base_dir, results = resumed
    expected = run_sql(base_dir, sql_definitions()[name])
    assert_same_table(results[name].select(*expected.column_names).toArrow(), expected)


def test_resumed_streams_write_side_outputs_exactly_once(spark, resumed):
    def read_stored_rows(location, *columns):
        return sorted_tuples(
            StoredTable(spark, str(resumed[0] / location)).read(), *columns
        )

    quarantine_df = spark.read.parquet(
        str(resumed[0] / "stream_normalize_trades/quarantine")
    )
    assert sorted_tuples(quarantine_df, "failed_columns") == [("direction",)]
    assert read_stored_rows("stream_latest_trades/unidentified", "direction") == [
        ("?",),
        ("LONG",),
    ]
    assert read_stored_rows("stream_trade_files/trades", "file_id", "net_pnl_usd") == [
        (5, 5),
        (7, 5),
    ]
    assert read_stored_rows(
        "stream_trade_files/rejected_records", "file_id", "pnl"
    ) == [(5, "tbd"), (7, "tbd")]
    assert read_stored_rows("stream_trade_files/failed_files", "file_id") == [(6,)]
    assert (1, "LOADED", 5) in read_stored_rows(
        "stream_trade_files/table", "file_id", "status", "parsed_file_id"
    )


def test_rows_written_by_sparse_batch_are_independent_of_history_size(spark, tmp_path):
    def make_rows(table, ids):
        if table == "source_files":
            return [
                make_delivered_file(file_id, WELL_FORMED_CSV, name=str(abs(file_id)))
                for file_id in ids
            ]
        correction_fields = {"correction_id": 1, "is_cancelled": False}
        return [
            make_trade(
                abs(n), n, 300 * abs(n), strategy_name=f"S{abs(n)}", **correction_fields
            )
            for n in ids
        ]

    def count_incremental_rows(name, history_size):
        job_dir = tmp_path / f"{name}{history_size}"
        counts = []
        for batch_id, ids in enumerate([range(1, history_size), [-3, -11, -19]]):
            if name in STREAMING_JOBS:
                job, table = STREAMING_JOBS[name]
                made_up.write_table_file(
                    job_dir / "landing" / f"{batch_id}.parquet",
                    table,
                    make_rows(table, ids),
                )
                job(
                    feeds.watch(spark, job_dir / "landing", table), str(job_dir)
                ).result()
            elif batch_id == 0:
                book = corrections.get_or_create_book(
                    make_df(spark, "trade_log", make_rows(name, ids)), str(job_dir)
                )
            else:
                corrections.merge_corrections(
                    book, make_df(spark, "trade_corrections", make_rows(name, ids))
                )
            counts.append(count_rows_written(job_dir))
        return counts[1] - counts[0]

    job_names = [
        "stream_latest_trades",
        "stream_strategy_performance",
        "stream_drawdown_monitor",
        "stream_trade_files",
    ]
    runs = {
        f"{name}{n}": partial(count_incremental_rows, name, n)
        for name in (*job_names, "book")
        for n in (20, 200)
    }
    assert list(run_concurrently(spark, **runs).values()) == [
        3,
        3,
        3,
        3,
        15,
        15,
        6,
        6,
        3,
        3,
    ]


def test_alert_fires_once_and_is_revised_only_by_rows_with_same_timestamp(
    spark, tmp_path
):
    def make_logged_trade(strategy, net, logged_minute, exit_minute=0):
        return make_trade(
            1,
            net,
            exit_minute,
            strategy_name=strategy,
            logged_at=START_TIME + timedelta(minutes=logged_minute),
        )

    batches = [
        [
            make_logged_trade("Edge", -10, 1),
            make_logged_trade("Back", -11, 1),
            make_logged_trade("Back", 50, 2),
            make_logged_trade("Tied", -12, 3),
        ]
        + [make_logged_trade("Saved", -12, 3), make_logged_trade(None, -99, 3)],
        [
            make_logged_trade("Tied", -1, 3),
            make_logged_trade("Saved", 5, 3),
            make_logged_trade("Edge", -9, 4, DAY),
            make_logged_trade("Back", -500, 5),
        ],
        [
            make_logged_trade("Edge", -0.014, 30 * DAY),
            make_logged_trade("Tied", 99, 30 * DAY),
        ],
    ]
    snapshots = []
    for batch_id, rows in enumerate(batches):
        made_up.write_table_file(
            tmp_path / "landing" / f"{batch_id}.parquet", "trade_log", rows
        )
        log_stream = feeds.watch(spark, tmp_path / "landing", "trade_log")
        alerts_df = alerts.loss_alerts(
            log_stream, str(tmp_path), limit_cents=1000
        ).result()
        snapshots.append(
            sorted_tuples(
                alerts_df, "strategy_name", "trades_at_alert", "net_at_alert_cents"
            )
        )
    assert snapshots == [
        [("Back", 1, -1100), ("Saved", 1, -1200), ("Tied", 1, -1200)],
        [("Back", 1, -1100), ("Tied", 2, -1300)],
        [("Back", 1, -1100), ("Edge", 2, -1001), ("Tied", 2, -1300)],
    ]


def test_drawdown_monitor_retains_trades_when_resumed_with_different_partition_size(
    spark, tmp_path
):
    for batch_id, (net, days) in enumerate([(-5, 7), (-6, 1)]):
        made_up.write_table_file(
            tmp_path / "landing" / f"{batch_id}.parquet",
            "trade_log",
            [make_trade(batch_id, net)],
        )
        log_stream = feeds.watch(spark, tmp_path / "landing", "trade_log")
        state_df = drawdowns.monitor(
            log_stream, str(tmp_path), days_per_partition=days
        ).result()
    assert sorted_tuples(state_df, "total_trades", "max_drawdown_usd") == [(2, 11)]


def test_drawdown_monitor_scans_old_periods_only_when_late_trade_falls_within_them(
    spark, tmp_path, monkeypatch
):
    def make_period_trade(period, net, strategy="Steady"):
        return make_trade(1, net, 64 * DAY * period, strategy_name=strategy)

    def compute_expected_state(strategy, rows):
        sorted_rows = sorted(
            rows,
            key=lambda row: (
                row["exit_time"] is None,
                row["exit_time"],
                row["trade_id"] is None,
            ),
        )
        equity = [
            0,
            *accumulate(
                -row["commission"]
                for row in sorted_rows
                if row["strategy_name"] == strategy
            ),
        ]
        drawdown_values = [
            peak - level for peak, level in zip(accumulate(equity, max), equity)
        ]
        return (
            strategy,
            len(equity) - 1,
            equity[-1],
            max(equity),
            -drawdown_values[-1],
            max(drawdown_values),
        )

    scanned_paths = []
    original_scan = StoredTable._scan
    monkeypatch.setattr(
        StoredTable,
        "_scan",
        lambda table, *args: scanned_paths.append(table.location)
        or original_scan(table, *args),
    )
    history = [
        make_period_trade(2 * index, net)
        for index, net in enumerate([30, -50, 10, 70, -20, -5])
    ]
    batches = [
        [
            *history,
            make_period_trade(9, -4, "Other"),
            make_trade(5, -8, exit_time=None),
            make_trade(None, 3, exit_time=None),
        ],
        [
            make_period_trade(10, 2),
            make_period_trade(7, -40),
            make_period_trade(11, 90),
            make_trade(6, -9, exit_time=None),
        ],
        [make_period_trade(3, -60), make_period_trade(12, 1, "Other")],
    ]
    ingested_rows, period_scan_flags = [], []
    for batch_id, rows in enumerate(batches):
        ingested_rows += rows
        scanned_paths.clear()
        made_up.write_table_file(
            tmp_path / "landing" / f"{batch_id}.parquet", "trade_log", rows
        )
        state_df = drawdowns.monitor(
            feeds.watch(spark, tmp_path / "landing", "trade_log"), str(tmp_path)
        ).result()
        assert sorted_tuples(state_df) == [
            compute_expected_state(strategy, ingested_rows)
            for strategy in ("Other", "Steady")
        ]
        period_scan_flags.append(str(tmp_path / "periods") in scanned_paths)
    assert period_scan_flags == [True, False, True]
    assert (
        StoredTable(spark, str(tmp_path / "stretches"))
        .read()
        .filter("strategy_name = 'Steady'")
        .count()
        == 5
    )


@pytest.mark.parametrize("files", [1, 4])
def test_replay_emits_each_row_once_across_micro_batches(spark, tmp_path, files):
    for file_index in range(files):
        rows = [make_trade(n, minute=n) for n in range(file_index, 40, files)]
        made_up.write_table_file(
            tmp_path / "trade_log.parquet" / f"{file_index}.parquet", "trade_log", rows
        )
    job = trades.normalize(
        feeds.replay(spark, str(tmp_path), "trade_log", str(tmp_path / "landing")),
        str(tmp_path),
    )
    assert sorted_tuples(job.result(), "trade_id") == [(n,) for n in range(40)]
    assert len(job.queries[0].recentProgress) >= 3
    assert (tmp_path / "landing").exists() == (files == 1)


def test_cli_updates_stored_tables(spark, tmp_path):
    correction = make_trade(1, 3, correction_id=1, is_cancelled=False)
    data_dir = made_up.write_data_dir(
        tmp_path / "data", trade_log=[make_trade(1, 5)], trade_corrections=[correction]
    )
    made_up.write_table_file(
        tmp_path / "landing" / "first.parquet", "price_bars", [make_bar(close=1.5)]
    )
    for command in (
        ["daily-profit", "--data", data_dir],
        ["corrections", "--data", data_dir],
    ):
        assert cli.main([*command, "--output", str(tmp_path / command[0])]) == 0
    assert (
        cli.main(
            [
                "stream",
                "price-kpis",
                "--landing",
                str(tmp_path / "landing"),
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )

    def read_stored_rows(location, column):
        return sorted_tuples(
            StoredTable(spark, str(tmp_path / location)).read(), column
        )

    assert read_stored_rows("daily-profit", "net_pnl_usd") == [(5,)]
    assert read_stored_rows("corrections", "commission") == [(-3,)]
    assert read_stored_rows("table", "current_price") == [(1.5,)]
