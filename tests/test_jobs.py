"""Tests for batch job outputs, failure handling and reruns, using synthetic input files."""

from pathlib import Path

import pytest

from pipwise import cli
from pipwise.errors import (
    ConstantFactorError,
    InvalidDataError,
    MissingColumnsError,
    MissingSourceError,
    StageFailedError,
)
from pipwise.jobs import (
    analysis,
    audit,
    dashboard,
    extra_columns,
    normalize,
    performance,
    risk,
    trade_files,
)
from pipwise.jobs.common import Inputs
from pipwise.queries import jobs
from pipwise.schemas import MINIMAL_TRADES, PRICES, SCENARIOS, SUPPORTED_PAIRS, TRADES
from pipwise.sources.csv_tables import screen_normalized
from pipwise.sources.releases import get_latest_release, publish
from tests.helpers import (
    single_row,
    explain_plan,
    read_csv_folder,
    run_sql,
    sorted_tuples,
)
from tests.made_up import (
    make_bar,
    csv_text,
    make_df,
    make_scenario,
    make_trade,
    write_table_file,
    write_data_dir,
)

TRADE_ROWS = [
    make_trade(1, 10, minute=3, strategy_name="Grid, wide"),
    make_trade(2, -30, minute=1, pair_name=" gbp/usd"),
    make_trade(3, 5, minute=2),
    make_trade(4, exit_time="pending"),
    make_trade(5, pair_name="EUR/GBP"),
]
BAR_ROWS = [
    make_bar(2, 1.3),
    make_bar(1, 1.2),
    make_bar(1, 1.2),
    make_bar(0, 0.6, pair_name="AUD/USD"),
    make_bar(3, volume=None),
]
SCENARIO_ROWS = [
    make_scenario(7 - n, 100 - 40 * n, (n / 100, n % 2, n % 3)) for n in range(7)
]
SCENARIO_ROWS += [make_scenario(0, vol_shock="?")]


def write_csv_inputs(
    directory, trades=TRADE_ROWS, bars=BAR_ROWS, scenarios=SCENARIO_ROWS
):
    paths = [
        directory / f"{dataset.name}.csv" for dataset in (TRADES, PRICES, SCENARIOS)
    ]
    for path, dataset, rows in zip(
        paths, (TRADES, PRICES, SCENARIOS), (trades, bars, scenarios)
    ):
        path.write_text(csv_text(dataset, rows), encoding="utf-8")
    return Inputs(*map(str, paths))


@pytest.fixture(scope="module")
def analysed(spark, tmp_path_factory):
    """Rerun a full CSV analysis after a final-stage failure and return a function that resolves its output paths."""
    base_dir = tmp_path_factory.mktemp("analysis")
    inputs = write_csv_inputs(base_dir)
    output = str(base_dir / "out")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(risk, "write_report", lambda release: 1 / 0)
        with pytest.raises(StageFailedError, match="stage 'risk' failed"):
            analysis.run(spark, inputs, output)
    args = [
        "--trades",
        inputs.trades,
        "--prices",
        inputs.prices,
        "--scenarios",
        inputs.scenarios,
    ]
    assert cli.main(["analyze", *args, "--output", output]) == 0
    return lambda stage, name: get_latest_release(spark, f"{output}/{stage}").location(
        name
    )


def test_analysis_rerun_does_not_duplicate_rows(spark, analysed):
    output = Path(analysed("risk", "report")).parents[2]
    assert sorted_tuples(analysis.compute_control_totals(spark, str(output))) == [
        (18, 3, -15, 2, 2, 4, 7, 128)
    ]


def test_audit_outputs(spark, analysed):
    summary = read_csv_folder(analysed("audit", "source_quality"))
    assert summary.to_csv(index=False).splitlines() == [
        "Dataset,FileName,Rows,Columns,MissingValues,DuplicateRows,ValidationStatus",
        "Forex Price Data,prices.csv,5,7,1,1,PASSED",
        "Monte Carlo Data,scenarios.csv,8,8,0,0,PASSED",
        "Trade Log Data,trades.csv,5,15,0,0,PASSED",
    ]
    assert list(read_csv_folder(analysed("audit", "price_trend")).Close) == [
        0.6,
        1.2,
        1.2,
        1.3,
    ]
    coverage = read_csv_folder(analysed("audit", "price_coverage")).iloc[0]
    assert list(coverage) == [
        "2024-03-10 00:00:00",
        "2024-03-10 02:00:00",
        4,
        2,
        "AUD/USD, EUR/USD",
    ]
    assert list(read_csv_folder(analysed("audit", "data_volumes")).Rows) == [8, 5]
    assert sorted_tuples(
        spark.read.parquet(analysed("audit", "rejected_bars")), "failed_columns"
    ) == [("volume",)]


def test_normalization_outputs(spark, analysed):
    normalized = read_csv_folder(
        analysed("normalize", "normalized_trades")
    ).sort_values("TradeID")
    assert list(normalized.columns[:15]) == list(TRADES.headers.values())
    assert list(normalized.columns[-4:]) == [
        "GrossPnL_USD",
        "Commission_USD",
        "NetPnL_USD",
        "PnL_Unit",
    ]
    assert list(normalized.PairName) == ["EUR/USD", "GBP/USD", "EUR/USD"]
    rejected_df = spark.read.parquet(analysed("normalize", "rejected_trades"))
    assert sorted_tuples(rejected_df, "trade_id", "failed_columns") == [
        ("4", "exit_time"),
        ("5", "pair_name"),
    ]
    assert list(read_csv_folder(analysed("normalize", "pair_audit")).NetPnL_USD) == [
        15,
        -30,
    ]


def test_performance_outputs(analysed):
    curve = read_csv_folder(analysed("performance", "equity_curve"))
    assert list(curve.columns) == [
        "TradeNumber",
        "CumulativeNetPnL_USD",
        "RunningPeak_USD",
        "Drawdown_USD",
    ]
    assert list(curve.CumulativeNetPnL_USD) == [0, -30, -25, -15]
    strategies = read_csv_folder(analysed("performance", "strategy_performance"))
    assert list(strategies.iloc[0]) == [
        "Grid, wide",
        1,
        1,
        0,
        100,
        0,
        -10,
        10,
        10,
        10,
        10,
        float("inf"),
    ]
    assert list(
        read_csv_folder(analysed("performance", "pair_performance")).PairName
    ) == ["EUR/USD", "GBP/USD"]
    assert list(
        read_csv_folder(analysed("performance", "pnl_histogram")).BinNumber
    ) == list(range(1, 21))
    report = (
        read_csv_folder(analysed("performance", "report"))
        .set_index(["Item", "Metric"])
        .Text
    )
    assert (report.index[0], report["All", "Win rate"]) == (
        ("All", "Total trades"),
        "66.67%",
    )
    assert (report["All", "Net PnL"], report["Grid, wide", "Profit factor"]) == (
        "$-15.00",
        "Infinite",
    )


def test_risk_outputs(spark, analysed):
    metrics = read_csv_folder(analysed("risk", "risk_metrics"), dtype=str)
    assert metrics.iloc[0].to_dict() == {
        "Metric": "Total Monte Carlo Scenarios",
        "Value": "7.000000",
    }
    factors = read_csv_folder(analysed("risk", "stress_sensitivity"), dtype=str)
    assert (
        ",".join(factors.iloc[0])
        == "ParallelShift,-1.000000,Negative,Strong,-40.000000,100.000000,1.000000"
    )
    assert list(read_csv_folder(analysed("risk", "preview")).ScenarioID) == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert [
        len(read_csv_folder(analysed("risk", name)))
        for name in ("tail_histogram", "regression_line")
    ] == [40, 200]
    assert sorted_tuples(
        spark.read.parquet(analysed("risk", "rejected_scenarios")), "vol_shock"
    ) == [("?",)]
    report = read_csv_folder(analysed("risk", "report")).set_index("Metric").Text
    assert (report["Risk factor"], report["Reconciliation"]) == (
        "ParallelShift",
        "PASSED",
    )


def test_parquet_log_with_custom_pairs_is_readable_by_performance_job(spark, tmp_path):
    source = write_table_file(
        tmp_path / "log.parquet",
        "trade_log",
        [make_trade(1, 7, pair_name="usd/chf"), make_trade(2)],
    )
    args = [
        "--trades",
        source,
        "--output",
        str(tmp_path / "out"),
        "--parquet-log",
        "--pairs",
    ]
    assert cli.main(["normalize", *args, "USD/CHF", "NZD/USD"]) == 0
    log_path = get_latest_release(spark, str(tmp_path / "out")).location(
        normalize.NORMALIZED_LOG
    )
    assert list(Path(log_path).glob("*.parquet"))
    assert sorted_tuples(
        screen_normalized(spark, log_path).accepted, "pair_name", "net_pnl_usd"
    ) == [("USD/CHF", 7)]
    with pytest.raises(SystemExit):
        cli.main(["normalize", *args, "EUR/GBP"])


def test_recomputed_pnl_overwrites_stale_input_columns(spark, tmp_path):
    stale_pnl = {"NetPnL_USD": -999, "grosspnl_usd": -1}
    row = (
        make_trade(entry_price=1.0, exit_price=1.5, position_size=100.0, commission=2.0)
        | stale_pnl
    )
    inputs = write_csv_inputs(tmp_path)
    Path(inputs.trades).write_text(
        csv_text(TRADES, [row], [*stale_pnl, *TRADES.headers])
    )
    releases = analysis.run(spark, inputs, str(tmp_path / "out"))
    summary = read_csv_folder(
        releases["performance"].location("performance_summary")
    ).iloc[0]
    assert (
        summary.TotalGrossPnL_USD,
        summary.TotalNetPnL_USD,
        summary.WinningTrades,
    ) == (50, 48, 1)
    first_path = releases["normalize"].location(normalize.NORMALIZED_LOG)
    second_path = normalize.run(spark, first_path, str(tmp_path / "again")).location(
        normalize.NORMALIZED_LOG
    )
    assert read_csv_folder(second_path).equals(read_csv_folder(first_path))


def test_minimal_flag_accepts_minimal_trade_schema(spark, tmp_path):
    source = str(tmp_path / "log.parquet")
    output = str(tmp_path / "out")
    make_df(spark, "trade_log", [make_trade(1, 7)]).select(
        *MINIMAL_TRADES.required
    ).write.parquet(source)
    assert cli.main(["normalize", "--trades", source, "--output", output]) == 1
    assert (
        cli.main(["normalize", "--trades", source, "--output", output, "--minimal"])
        == 0
    )
    valid_df = screen_normalized(
        spark, get_latest_release(spark, output).location(normalize.NORMALIZED_LOG)
    ).accepted
    assert sorted_tuples(valid_df, "strategy_name", "net_pnl_usd") == [(None, 7)]


def test_normalize_files_requires_minimal_schema_and_preserves_extra_columns(
    spark, tmp_path
):
    required = list(MINIMAL_TRADES.required)
    extras = {"Desk": "north", "NetPnL_USD": -999, "FileID": 77}
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        csv_text(
            TRADES,
            [make_trade(1, 7) | extras, make_trade(2, pnl="?")],
            [*required, *extras],
        )
    )
    (tmp_path / "in/b.csv").write_text(csv_text(TRADES, [make_trade(3)], required[:-1]))
    args = [
        "normalize-files",
        "--files",
        str(tmp_path / "in"),
        "--output",
        str(tmp_path / "out"),
    ]
    assert (cli.main([*args, "--strict"]), cli.main(args)) == (1, 0)
    release = get_latest_release(spark, str(tmp_path / "out"))
    (row,) = read_csv_folder(release.location(normalize.NORMALIZED_LOG)).to_dict(
        "records"
    )
    assert [row[name] for name in extras] == ["north", 7, 1]
    assert sorted_tuples(
        spark.read.parquet(release.location("rejected_files")), "missing_columns"
    ) == [("Commission",)]
    assert sorted_tuples(
        spark.read.parquet(release.location("rejected_trades")), "failed_columns"
    ) == [("pnl",)]


def test_extra_columns_with_similar_headers_do_not_collide(spark, tmp_path):
    extras_by_file = {
        "a": {
            "broker_ref": "x1",
            "Desk": "north",
            "net_pnl_usd": "own",
            "trade_id ": "t",
        },
        "b": {
            "BrokerRef": "x1",
            "desk": "NA",
            "DESK": " south",
            "Desk": "north",
            "a.b`c": "odd",
        },
    }
    (tmp_path / "in").mkdir()
    for net_pnl, (name, extras) in enumerate(extras_by_file.items(), start=1):
        text = csv_text(
            TRADES, [make_trade(net_pnl, net_pnl) | extras], [*extras, *TRADES.headers]
        )
        (tmp_path / "in" / f"{name}.csv").write_text(text)
    for job in (normalize.run, normalize.run_on_delivery, extra_columns.run):
        release = job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        normalized = (
            read_csv_folder(release.location(normalize.NORMALIZED_LOG))
            .sort_values("TradeID")
            .fillna("NA")
        )
        assert list(normalized.NetPnL_USD) == [1, 2]
        for row, extras in zip(normalized.to_dict("records"), extras_by_file.values()):
            assert {header: row[header.strip()] for header in extras} == extras
    assert sorted_tuples(release.tables[extra_columns.PROFIT_TABLE]) == [
        ("BrokerRef", "x1", 1, 2),
        ("DESK", " south", 1, 2),
        ("Desk", "north", 2, 3),
        ("a.b`c", "odd", 1, 2),
        ("broker_ref", "x1", 1, 1),
        ("net_pnl_usd", "own", 1, 1),
        ("trade_id", "t", 1, 1),
    ]


def test_extra_parquet_column_names_are_preserved(spark, tmp_path):
    trades_df = make_df(spark, "trade_log", [make_trade()]).selectExpr(
        "*", "0.5D AS swap_fee_usd", "'x1' AS broker_ref"
    )
    trades_df.write.parquet(str(tmp_path / "log.parquet"))
    release = normalize.run(spark, str(tmp_path / "log.parquet"), str(tmp_path / "out"))
    (row,) = read_csv_folder(release.location(normalize.NORMALIZED_LOG)).to_dict(
        "records"
    )
    assert (row["swap_fee_usd"], row["broker_ref"], row["NetPnL_USD"]) == (
        0.5,
        "x1",
        10,
    )


def test_scenario_range_publishes_kpis(spark, tmp_path):
    args = [
        "--scenarios",
        write_csv_inputs(tmp_path).scenarios,
        "--output",
        str(tmp_path / "out"),
    ]
    assert cli.main(["scenario-range", *args, "--ids", "0", "3"]) == 0
    kpis = read_csv_folder(
        get_latest_release(spark, str(tmp_path / "out")).location("scenario_kpis")
    )
    assert list(kpis.iloc[0]) == ["chosen", 0, 3, 3, -100, -60, -140]


def test_restatement_reports_removed_and_added_trades_per_correction(spark, tmp_path):
    def make_correction(correction_id, trade_id, net_pnl=0, **overrides):
        return (
            make_trade(
                trade_id, net_pnl, correction_id=correction_id, is_cancelled=False
            )
            | overrides
        )

    trades = [
        make_trade(1, 10),
        make_trade(1, 10),
        make_trade(2, 5),
        make_trade(3, 4),
        make_trade(None, 1),
    ]
    corrections = [
        make_correction(2, 1, 7),
        make_correction(2, 1, 7),
        make_correction(1, 1, 99),
        make_correction(3, 2, is_cancelled=True),
    ]
    corrections += [make_correction(4, 3, direction="?"), make_correction(5, 9, 100)]
    data_dir = write_data_dir(tmp_path, trade_log=trades, trade_corrections=corrections)
    assert (
        cli.main(["restate", "--data", data_dir, "--output", str(tmp_path / "out")])
        == 0
    )
    release = get_latest_release(spark, str(tmp_path / "out"))
    assert list(read_csv_folder(release.location("restated_profit")).iloc[0])[3:] == [
        5,
        30,
        4,
        29,
        2,
        107,
        3,
        108,
    ]
    changes = sorted_tuples(
        spark.read.parquet(release.location("changed_trades")).distinct(),
        "change",
        "correction_id",
    )
    assert changes == [
        ("ADDED", 2),
        ("ADDED", 5),
        ("REMOVED", 2),
        ("REMOVED", 3),
        ("REMOVED", 4),
    ]


def test_open_book_risk_uses_only_hours_with_returns_for_all_pairs(spark, tmp_path):
    trades = [
        make_trade(1, is_open=True, position_size=8.0),
        make_trade(2, is_open=True),
        make_trade(2),
    ]
    trades += [
        make_trade(
            3,
            is_open=True,
            pair_name="usd/jpy",
            direction="SHORT",
            position_size=6.0,
            entry_price=None,
        )
    ]
    bars = [
        make_bar(hour, close, pair_name=pair)
        for pair in SUPPORTED_PAIRS
        for hour, close in enumerate([2, 4, 2])
    ]
    data_dir = write_data_dir(
        tmp_path, trade_log=trades, price_bars=[*bars, make_bar(3, 10)]
    )
    assert (
        cli.main(["open-book", "--data", data_dir, "--output", str(tmp_path / "out")])
        == 0
    )
    location = get_latest_release(spark, str(tmp_path / "out")).location
    assert list(read_csv_folder(location("open_positions")).OpenPosition) == [
        0,
        8,
        0,
        0,
        -6,
    ]
    assert list(read_csv_folder(location("scenario_profits")).PortfolioPnL) == [
        80 - 3,
        -40 + 6,
    ]
    portfolio = (
        read_csv_folder(location("open_book_risk")).set_index("Book").loc["Portfolio"]
    )
    assert list(portfolio) == pytest.approx([2, -34, 28.45, 34, 32.89, 34])


def test_strict_mode_fails_on_invalid_data_without_publishing(spark, tmp_path):
    inputs = write_csv_inputs(tmp_path)
    output = str(tmp_path / "out")
    for job, source in [
        (audit.run, inputs),
        (normalize.run, inputs.trades),
        (normalize.quarantine, inputs.trades),
        (trade_files.run, inputs.trades),
        (risk.run, inputs.scenarios),
    ]:
        with pytest.raises(InvalidDataError):
            job(spark, source, output, strict=True)
    with pytest.raises(MissingSourceError):
        get_latest_release(spark, output)


def test_analysis_stops_at_first_failed_stage(spark, tmp_path):
    inputs = write_csv_inputs(tmp_path)
    Path(inputs.prices).write_text("DateTime,Close\n")
    with pytest.raises(StageFailedError) as exc_info:
        analysis.run(spark, inputs, str(tmp_path / "out"))
    assert exc_info.value.stage == "audit"
    assert isinstance(exc_info.value.__cause__, MissingColumnsError)
    assert not (tmp_path / "out").exists()


def test_performance_job_fails_on_missing_log_or_invalid_amounts(spark, tmp_path):
    log_path = tmp_path / "log.csv"
    with pytest.raises(MissingSourceError):
        performance.run(spark, str(log_path), str(tmp_path / "out"))
    log_path.write_text(
        "TradeID,PairName,StrategyName,ExitDateTime,GrossPnL_USD,Commission_USD,NetPnL_USD\n1,A,B,,1,,1\n"
    )
    with pytest.raises(InvalidDataError, match="commission_usd"):
        performance.run(spark, str(log_path), str(tmp_path / "out"))


def test_risk_job_skips_sensitivities_when_a_factor_is_constant(spark, tmp_path):
    rows = [make_scenario(n, n, (n, n, 0), eurusd_pnl=9.0) for n in range(3)]
    source = write_table_file(tmp_path / "scenarios.parquet", "risk_scenarios", rows)
    output = str(tmp_path / "out")
    release = risk.run(spark, source, output)
    output_names = {path.name for path in Path(release.folder).iterdir()}
    assert {"risk_metrics", "constant_factors"} <= output_names
    assert not {"stress_sensitivity", "regression_line"} & output_names
    assert single_row(release.tables["scenario_validation"])["status"] == "WARNING"
    with pytest.raises(ConstantFactorError, match="CorrShock"):
        risk.run(spark, source, output, strict=True)
    assert get_latest_release(spark, output).folder != release.folder
    assert {
        path.name for path in Path(get_latest_release(spark, output).folder).iterdir()
    } == output_names


def test_only_successful_rerun_replaces_previous_release(spark, tmp_path, capsys):
    def publish_rows(row_count, before_commit):
        with publish(spark, str(tmp_path)) as release:
            release.write("numbers", spark.range(row_count).toDF("trade_id"))
            before_commit()

    publish_rows(5, lambda: None)
    publish_rows(2, lambda: None)
    with pytest.raises(ZeroDivisionError):
        publish_rows(9, lambda: 1 / 0)
    assert sorted_tuples(
        get_latest_release(spark, str(tmp_path)).read("numbers", {"trade_id": "bigint"})
    ) == [(0,), (1,)]
    assert cli.main(["unused", "--folder", str(tmp_path)]) == 0
    assert capsys.readouterr().out == f"{tmp_path}/run-000001\n"


def test_trade_files_job_quarantines_invalid_files_and_rows(spark, tmp_path):
    (tmp_path / "in").mkdir()
    write_csv_inputs(tmp_path / "in")
    release = trade_files.run(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted_tuples(release.tables["rejected_files"], "file_name") == [
        ("prices.csv",),
        ("scenarios.csv",),
    ]
    assert release.tables["rejected_trades"].count() == 2
    assert len(read_csv_folder(release.location("normalized_trades"))) == 3
    assert list(read_csv_folder(release.location("pair_performance")).NetPnL_USD) == [
        15,
        -30,
    ]


def test_dashboard_refresh_drops_stale_rows_and_supports_partition_pruning(
    spark, tmp_path
):
    def refresh(*trades):
        sessions = [{"session_name": "Early", "open_hour": 0, "close_hour": 2}]
        source_rows = (
            trades,
            [make_bar(), make_bar(pair_name="eur/usd\u3000")],
            [make_scenario()],
            sessions,
        )
        source_dfs = [
            make_df(spark, table, rows)
            for table, rows in zip(dashboard.SOURCE_TABLES, source_rows)
        ]
        return dashboard.refresh(spark, *source_dfs, str(tmp_path))

    refresh(make_trade(9))
    model = refresh(
        make_trade(1),
        make_trade(2, pair_name="USD/JPY", minute=150),
        make_trade(3, exit_time=None),
    ).tables
    march_df = dashboard.read_month(
        spark, str(tmp_path), "trades", "EUR/USD", "2024-03"
    )
    assert sorted_tuples(march_df, "trade_id") == [(1,)]
    assert "EURUSD" in next(
        line
        for line in explain_plan(march_df).splitlines()
        if "PartitionFilters" in line
    )
    assert (
        dashboard.read_month(
            spark, str(tmp_path), "prices", "eur/usd\u3000", "2024-03"
        ).count()
        == 1
    )
    joined_df = model["trades"].join(model["time_dimension"], "time_key", "left")
    assert sorted_tuples(joined_df, "trade_id", "hour_of_day", "session_name") == [
        (1, 0, "Early"),
        (2, 2, None),
        (3, None, None),
    ]


def test_report_facts_match_source_tables(spark, small_dir):
    rows = jobs.report_facts(spark, small_dir).collect()
    facts = {row[:3]: row for row in rows}
    assert len(facts) == len(rows)
    assert all(row.text for row in rows)
    for strategy in run_sql(
        small_dir, "SELECT strategy_name, @scorecard FROM @trades GROUP BY 1"
    ).to_pylist():
        if strategy["strategy_name"] is not None:
            fact = facts["Strategy performance", strategy["strategy_name"], "Net PnL"]
            assert fact.value == pytest.approx(strategy["net_pnl_usd"])
    (metrics,) = run_sql(
        small_dir, "SELECT @risk_metrics FROM @pooled_cutoffs"
    ).to_pylist()
    assert (
        facts["Portfolio risk", "All", "CVaR 99%"].text
        == f"${metrics['cvar_99_usd']:,.2f}"
    )
    assert (
        facts["Source data quality", "Trade Log Data", "Validation status"].text
        == "PASSED"
    )
    assert facts["Dominant factor", "All", "Risk factor"].text == "ParallelShift"


def test_cli_writes_query_output_and_reports_errors(spark, small_dir, tmp_path, capsys):
    assert (
        cli.main(
            [
                "query",
                "pair_audit",
                "--data",
                small_dir,
                "--output",
                str(tmp_path / "pairs"),
            ]
        )
        == 0
    )
    assert len(read_csv_folder(tmp_path / "pairs")) == 5
    assert (
        cli.main(
            [
                "risk",
                "--scenarios",
                str(tmp_path / "nowhere"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert "no input at" in capsys.readouterr().err
