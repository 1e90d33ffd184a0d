"""Tests for reading source files and writing output tables. All data, including corrupt files, is synthetic."""

import random
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from pipwise.errors import InvalidDataError, MissingColumnsError, MissingSourceError
from pipwise.functions.sql import extend
from pipwise.operators.cleaning import clean_headers, coerce_types, missing_columns
from pipwise.operators.quality import type_violations
from pipwise.queries.performance import pair_performance
from pipwise.schemas import NORMALIZED_TRADES, PRICES, SCENARIOS, TRADES
from pipwise.sources import csv_tables, readers, tables
from tests import made_up
from tests.helpers import read_csv_folder, settings, sorted_tuples
from tests.made_up import make_bar, csv_text, make_df, make_trade

NORMALIZED_HEADER = "NetPnL_USD,TradeID,PairName,StrategyName,ExitDateTime,GrossPnL_USD,Commission_USD\n"


def texts(spark, *values):
    return spark.createDataFrame(
        pa.table({"n": range(len(values)), "cell": pa.array(values, pa.string())})
    )


@pytest.mark.parametrize(
    ("dtype", "valid", "invalid"),
    [
        (
            "double",
            {" -1.5e2 ": -150.0, ".5": 0.5},
            ["1d", "Infinity", "NaN", "1e999", "1,5", "", "1\n"],
        ),
        (
            "bigint",
            {"+7": 7, "9223372036854775807": 2**63 - 1},
            ["7.0", "9223372036854775808"],
        ),
        ("boolean", {"tRuE": True, " false": False}, ["yes", "1", "t"]),
        (
            "timestamp_ntz",
            {
                "2024-02-29": datetime(2024, 2, 29),
                "2024-03-10T02:30:59.999999999": datetime(
                    2024, 3, 10, 2, 30, 59, 999999
                ),
            },
            [
                "2023-02-29",
                "2024",
                "2024-03-10 24:00:00",
                "2024-03-10 10:00:00+01:00",
                "today",
            ],
        ),
    ],
)
def test_coerce_types_casts_only_well_formed_values(spark, dtype, valid, invalid):
    typed_df = coerce_types(texts(spark, *valid, *invalid), {"cell": dtype})
    assert [value for _, value in sorted_tuples(typed_df, "n", "cell")] == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_coerce_types_fails_on_malformed_values_in_raise_mode(spark):
    assert sorted_tuples(
        coerce_types(texts(spark, "1", "NA"), {"cell": "double"}, "raise"), "cell"
    ) == [(1,), (None,)]
    with pytest.raises(PySparkException, match="malformed cell: tbd"):
        coerce_types(texts(spark, "tbd"), {"cell": "double"}, "raise").collect()


def test_missing_and_malformed_values_are_counted_separately(spark):
    typed_df = coerce_types(texts(spark, "1", "NA", None, "tbd"), {"cell": "double"})
    assert sorted_tuples(type_violations(typed_df, {"cell": "Cell"})) == [
        ("Cell", 4, 2, 1, "FAILED")
    ]


def test_headers_are_trimmed_and_duplicates_suffixed(spark):
    df = clean_headers(
        spark.sql("SELECT 1, 2, 3").toDF(" TradeID\t", "TradeID", "Desk "),
        TRADES.headers,
    )
    assert df.columns == ["trade_id", "trade_id_2", "Desk"]
    assert missing_columns(df, ["trade_id", "pnl"]) == ["pnl"]


@pytest.mark.parametrize(
    ("dataset", "read"),
    [
        (TRADES, readers.read_trades),
        (PRICES, readers.read_prices),
        (SCENARIOS, readers.read_scenarios),
    ],
)
def test_directory_and_source_files_table_give_same_results(
    strained, tmp_path, dataset, read
):
    source_files = [
        file
        for file in made_up.generate_dirty_tables()["source_files"]
        if file["dataset_name"] == dataset.name
    ][:11]
    files = []
    for file_id, file in enumerate(source_files, start=1):
        text = file["csv_text"] or ""
        files.append(
            file
            | {
                "file_id": file_id,
                "file_name": f"day {file_id:02d}+.csv",
                "csv_text": text,
            }
        )
        (tmp_path / files[-1]["file_name"]).write_bytes(text.encode())
    dir_result = read(strained, str(tmp_path))
    table_result = read(strained, make_df(strained, "source_files", files))
    assert sorted_tuples(dir_result.rows) == sorted_tuples(table_result.rows) != []
    assert (
        sorted_tuples(dir_result.rejected_files)
        == sorted_tuples(table_result.rejected_files)
        != []
    )


def test_large_file_is_split_across_partitions(spark, tmp_path):
    columns = list(reversed(TRADES.headers))
    (tmp_path / "log.csv").write_text(
        csv_text(TRADES, [make_trade(i) for i in range(1000)], columns)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 16384}):
        result = readers.read_trades(spark, str(tmp_path / "log.csv"))
        rows = sorted_tuples(result.rows.selectExpr("trade_id", "spark_partition_id()"))
    assert [trade_id for trade_id, _ in rows] == list(range(1000))
    assert len({partition_id for _, partition_id in rows}) > 4


def measure_bytes_read(spark, action):
    """Run `action` and return its result and the number of bytes Spark read from local files."""

    def get_total_bytes_read():
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return max(
            fs_stats.getBytesRead()
            for fs_stats in statistics
            if fs_stats.getScheme() == "file"
        )

    bytes_before = get_total_bytes_read()
    return action(), get_total_bytes_read() - bytes_before


def test_large_file_is_scanned_once_and_keeps_repeated_headers_as_records(
    spark, tmp_path
):
    text = csv_text(
        TRADES, [make_trade(i, strategy_name="x" * 900) for i in range(100)]
    )
    header, _, records = text.partition("\n")
    (tmp_path / "large.csv").write_text(
        f"\ufeff\n{text}{header}\n{records * 100}{text}"
    )
    (tmp_path / "small.csv").write_text(
        csv_text(TRADES, [make_trade(7)], list(reversed(TRADES.headers)))
    )

    def count_records():
        df = readers.read_trades(spark, str(tmp_path)).rows.selectExpr(
            "file_id", "trade_id IS NULL AS is_header"
        )
        return sorted_tuples(df.groupBy("file_id", "is_header").count())

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2**21}):
        counts, bytes_read = measure_bytes_read(spark, count_records)
    assert counts == [(1, False, 10_200), (1, True, 2), (2, False, 1)]
    assert bytes_read < 1.15 * (tmp_path / "large.csv").stat().st_size


def test_written_table_is_read_in_one_pass_until_file_is_added(spark, tmp_path):
    df = spark.range(20_000).selectExpr("id AS trade_id", "'Steady' AS strategy_name")
    csv_tables.write_table(df, str(tmp_path / "out"))
    size_bytes = sum(file.stat().st_size for file in (tmp_path / "out").glob("*.csv"))

    def read_trade_ids():
        return sorted_tuples(
            csv_tables.read_table(spark, str(tmp_path / "out"), {"trade_id": "bigint"})
        )

    trade_ids, bytes_read = measure_bytes_read(spark, read_trade_ids)
    assert (
        trade_ids == sorted_tuples(df, "trade_id")
        and size_bytes <= bytes_read < 1.2 * size_bytes
    )
    with pytest.raises(MissingColumnsError, match="pnl"):
        csv_tables.read_table(spark, str(tmp_path / "out"), {"pnl": "double"})
    (tmp_path / "out" / "late.csv").write_text("StrategyName,TradeID\nOther,-1\n")
    assert read_trade_ids() == [(-1,), *trade_ids]


def test_header_is_detected_after_blank_input_splits(spark, tmp_path):
    (tmp_path / "log.csv").write_text(
        "\r\n" * 5000 + csv_text(TRADES, [make_trade(1), make_trade(2)])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2048}):
        assert sorted_tuples(
            readers.read_trades(spark, str(tmp_path), strict=True).rows, "trade_id"
        ) == [(1,), (2,)]


def test_hidden_files_skipped_by_spark_are_reported(spark, tmp_path):
    for name in (
        "log.csv",
        "_late 100%.csv",
        "march/.draft.CSV",
        "_temporary/_part.csv",
        "_SUCCESS",
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(csv_text(TRADES, [make_trade()]))
    result = readers.read_trades(spark, str(tmp_path))
    assert result.rows.count() == 1
    assert sorted_tuples(result.rejected_files, "file_name") == [
        (".draft.CSV",),
        ("_late 100%.csv",),
    ]
    with pytest.raises(MissingColumnsError, match="starts with an underscore"):
        readers.open_source(spark, str(tmp_path / "_late 100%.csv"), TRADES)


def test_merges_schemas_with_thousands_of_extra_columns(spark, tmp_path):
    for file_index in range(3):
        extra_columns = {f"Note{file_index}x{i}": f"n{i}" for i in range(700)}
        (tmp_path / f"{file_index}.csv").write_text(
            csv_text(
                TRADES,
                [make_trade(file_index) | extra_columns],
                [*extra_columns, *TRADES.headers],
            )
        )
    typed_df = readers.open_source(spark, str(tmp_path), TRADES).typed
    assert len(typed_df.columns) > 2115
    assert sorted_tuples(typed_df, "trade_id", "Note1x699") == [
        (0, None),
        (1, "n699"),
        (2, None),
    ]


def test_invalid_files_and_records_are_quarantined_or_raise_in_strict_mode(spark):
    malformed_file = made_up.make_delivered_file(
        1,
        csv_text(PRICES, [make_bar(0), make_bar(1, volume="3k", bar_time=None)]),
        "prices",
    )
    incomplete_file = made_up.make_delivered_file(
        2, "DateTime,PairName,Open,High,Low\n", "prices"
    )
    result = readers.read_prices(
        spark, make_df(spark, "source_files", [malformed_file, incomplete_file])
    )
    assert result.rows.count() == 1
    assert sorted_tuples(
        result.rejected_records, "file_id", "volume", "failed_columns"
    ) == [(1, "3k", "bar_time,volume")]
    assert sorted_tuples(result.rejected_files) == [
        (2, "file2.csv", "Close,Volume", "lacks the columns Close,Volume")
    ]
    with pytest.raises(InvalidDataError, match="bar_time,volume"):
        readers.read_prices(
            spark, make_df(spark, "source_files", [malformed_file]), strict=True
        )
    with pytest.raises(MissingColumnsError, match="Close,Volume"):
        readers.read_prices(
            spark, make_df(spark, "source_files", [incomplete_file]), strict=True
        )


def test_readers_raise_on_missing_source_or_columns(spark, tmp_path):
    with pytest.raises(MissingSourceError):
        readers.read_trades(spark, str(tmp_path / "nowhere"))
    with pytest.raises(MissingSourceError):
        readers.open_source(spark, str(tmp_path), TRADES)
    made_up.write_table_file(
        tmp_path / "bars" / "part.parquet", "price_bars", [make_bar()]
    )
    with pytest.raises(MissingColumnsError, match="trade_id"):
        readers.open_source(spark, str(tmp_path / "bars"), TRADES)


def test_load_raises_on_missing_table_or_columns(spark, tmp_path):
    made_up.write_table_file(
        tmp_path / "trade_corrections.parquet", "trade_log", [make_trade()]
    )
    with pytest.raises(MissingSourceError):
        tables.load(spark, str(tmp_path), "trade_log")
    with pytest.raises(MissingColumnsError, match="correction_id, is_cancelled"):
        tables.load(spark, str(tmp_path), "trade_corrections")
    make_df(spark, "trade_log", [make_trade()]).drop("commission").write.parquet(
        str(tmp_path / "trade_log.parquet")
    )
    with pytest.raises(MissingColumnsError, match="commission"):
        pair_performance(spark, str(tmp_path))


def test_timezone_aware_timestamps_are_read_as_utc(spark, tmp_path):
    tz_aware_df = extend(
        make_df(spark, "price_bars", [make_bar()]),
        {"bar_time": "TIMESTAMP'2024-03-10 04:30:00.25+02:00'"},
    )
    tz_aware_df.write.parquet(str(tmp_path / "bars"))
    typed_df = readers.open_source(spark, str(tmp_path / "bars"), PRICES).typed
    assert sorted_tuples(typed_df, "bar_time") == [
        (datetime(2024, 3, 10, 2, 30, 0, 250000),)
    ]


def test_csv_source_preserves_extra_columns(spark, tmp_path):
    extra_columns = {"Desk.Name": "north", "volume ": "NA"}
    (tmp_path / "bars.csv").write_text(
        csv_text(
            PRICES, [make_bar() | extra_columns], [*extra_columns, *PRICES.headers]
        )
    )
    source = readers.open_source(spark, str(tmp_path), PRICES)
    assert source.stored.columns == [*PRICES.headers, "Desk.Name", "volume_"]
    assert sorted_tuples(source.typed, "volume", "`Desk.Name`", "volume_") == [
        (100.0, "north", None)
    ]


def test_csv_round_trip_preserves_arbitrary_strings_and_doubles(spark, tmp_path):
    rng = random.Random(0)
    chars = [
        "a",
        " ",
        ",",
        '"',
        "'",
        "\\",
        "\n",
        "\r",
        "\t",
        "\0",
        "#",
        "\ufeff",
        " ",
        "\u00e9",
    ]
    names = [
        *made_up.EDGE_CASE_NAMES,
        *("".join(rng.choices(chars, k=rng.randrange(6))) for _ in range(3000)),
    ]
    rows = [(name, rng.uniform(-1, 1) * 10 ** rng.randint(-300, 300)) for name in names]
    df = spark.createDataFrame(
        pa.table(dict(zip(("strategy_name", "net_pnl_usd"), zip(*rows))))
    )
    csv_tables.write_table(df, str(tmp_path / "out"))
    assert sorted_tuples(
        csv_tables.read_table(spark, str(tmp_path / "out"), dict(df.dtypes))
    ) == sorted_tuples(df)


def test_write_table_formats_headers_timestamps_and_decimals(spark, tmp_path):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ'2024-03-10 02:30:01.9' AS exit_time, 2D / 3 AS win_rate_pct, double(NULL) AS r_squared"
    )
    csv_tables.write_table(df, str(tmp_path / "out"), decimals=6)
    actual = read_csv_folder(
        tmp_path / "out", dtype=str, keep_default_na=False
    ).to_dict("records")
    assert actual == [
        {
            "ExitDateTime": "2024-03-10 02:30:01",
            "WinRate_Pct": "0.666667",
            "R_Squared": "",
        }
    ]


def test_read_normalized_tolerates_malformed_timestamps_but_not_amounts(
    spark, tmp_path
):
    def write_and_read(file_name, text):
        (tmp_path / file_name).write_text(text)
        return sorted_tuples(
            csv_tables.read_normalized(spark, str(tmp_path / file_name))
        )

    assert write_and_read(
        "time.csv", NORMALIZED_HEADER + "3,1,EUR/USD,NA,soon,10,7\n"
    ) == [(1, "EUR/USD", None, None, 10, 7, 3)]
    with pytest.raises(PySparkException, match="invalid net_pnl_usd"):
        write_and_read(
            "money.csv", NORMALIZED_HEADER + "lots,1,EUR/USD,A,2024-01-01,10,7\n"
        )
    with pytest.raises(MissingColumnsError, match="commission_usd"):
        write_and_read("short.csv", NORMALIZED_HEADER.replace("Commission_USD", "Fee"))


def test_read_normalized_handles_per_file_column_order_and_line_endings(
    spark, tmp_path
):
    columns = list(NORMALIZED_TRADES.headers)
    amounts = {"gross_pnl_usd": 10.0, "commission_usd": 7.0, "net_pnl_usd": 3.0}
    rows = [
        make_trade(strategy_name=name) | amounts
        for name in ("Plain", "a,b", "two,\nlines", "cr,\r\n\r\nlf")
    ]
    layouts = [
        ("net_pnl_usd", "\r\n"),
        ("exit_time", "\r\n\r\n"),
        ("strategy_name", "\r\n"),
        ("trade_id", "\n"),
    ]
    for last_column, line_ending in layouts:
        column_order = sorted(columns, key=last_column.__eq__)
        (tmp_path / f"{last_column}.csv").write_bytes(
            csv_text(NORMALIZED_TRADES, rows, column_order, line_ending).encode()
        )
    expected = sorted(tuple(row[name] for name in columns) for row in rows)
    assert sorted_tuples(csv_tables.read_normalized(spark, str(tmp_path))) == sorted(
        expected * len(layouts)
    )
    assert (
        sorted_tuples(
            csv_tables.read_normalized(spark, str(tmp_path / "exit_time.csv"))
        )
        == expected
    )


def test_read_normalized_splits_large_file_without_multiline_records(spark, tmp_path):
    records = "".join(
        f"3,{trade_id},EUR/USD,A,2024-01-01,10,7\r\n\r\n" for trade_id in range(2000)
    )
    (tmp_path / "large.csv").write_bytes((NORMALIZED_HEADER + records).encode())
    (tmp_path / "small.csv").write_text(
        NORMALIZED_HEADER + '3,2000,EUR/USD,"A\nB",,10,7\n'
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 8192}):
        trades_df = csv_tables.read_normalized(spark, str(tmp_path))
        rows = sorted_tuples(
            trades_df.selectExpr("trade_id", "commission_usd", "spark_partition_id()")
        )
    assert [row[:2] for row in rows] == [(trade_id, 7) for trade_id in range(2001)]
    assert len({row[2] for row in rows}) > 4


def test_write_table_rejects_header_collisions(spark, tmp_path):
    with pytest.raises(InvalidDataError, match="NetPnL_USD, net_pnl_usd"):
        csv_tables.write_table(
            spark.sql("SELECT 1 AS NetPnL_USD, 2 AS net_pnl_usd"), str(tmp_path / "out")
        )
