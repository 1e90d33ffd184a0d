"""Test data builders. All trades, prices, names and corrupted values are synthetic."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from pipwise.schemas import DATASETS, SUPPORTED_PAIRS, TABLE_SCHEMAS, TRADES

NAN = float("nan")
INF = float("inf")

# This date includes the hour that New York skips for daylight saving time.
START_TIME = datetime(2024, 3, 10)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_NAMES = [
    "",
    " ",
    "NA",
    "null",
    " padded ",
    "a,b",
    'say "hi"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "#hash",
    "it's",
    "${env:HOME}",
    "Mar\u00e9e",
    "Mare\u0301e",
    "\uff2bite",
    "Kite \U0001fa81",
    "x" * 5000,
    None,
]


def make_arrow_table(table, rows):
    columns = (column.split() for column in TABLE_SCHEMAS[table].split(", "))
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), TABLE_SCHEMAS[table])


def write_table_file(path, table, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)
    return str(path)


def write_data_dir(folder, **rows_by_table):
    """Write one Parquet file per source table, leaving unspecified tables empty, and return the directory path."""
    for table in TABLE_SCHEMAS:
        write_table_file(
            folder / f"{table}.parquet", table, rows_by_table.get(table, [])
        )
    return str(folder)


def make_trade(trade_id=1, net=10.0, minute=0, **overrides):
    """Build a valid trade with a net P&L of exactly `net` that closes `minute` minutes after `START_TIME`."""
    exit_time = START_TIME + timedelta(minutes=minute)
    return {
        "trade_id": trade_id,
        "pair_name": "EUR/USD",
        "strategy_name": "Steady",
        "signal_type": "BUY",
        "direction": "LONG",
        "entry_price": 1.25,
        "exit_price": 1.25,
        "entry_time": exit_time - timedelta(hours=1),
        "exit_time": exit_time,
        "position_size": 100000.0,
        "pnl": 0.0,
        "pnl_pips": 0.0,
        "holding_days": 0.04,
        "commission": -float(net),
        "is_open": False,
        "logged_at": exit_time,
    } | overrides


def make_bar(hour=0, close=1.25, **overrides):
    bar_time = START_TIME + timedelta(hours=hour)
    return {
        "feed_id": 1,
        "bar_time": bar_time,
        "pair_name": "EUR/USD",
        "open_price": close - 0.001,
        "high_price": close + 0.002,
        "low_price": close - 0.002,
        "close_price": float(close),
        "volume": 100.0,
        "received_at": bar_time + timedelta(hours=1),
    } | overrides


def make_scenario(scenario_id=1, pnl=0.0, shocks=(0.0, 0.0, 0.0), **overrides):
    return {
        "scenario_id": scenario_id,
        **dict(zip(("parallel_shift", "vol_shock", "corr_shock"), map(float, shocks))),
        "eurusd_pnl": pnl / 2,
        "usdjpy_pnl": pnl / 4,
        "gbpusd_pnl": pnl / 4,
        "portfolio_pnl": float(pnl),
        "run_id": 1,
    } | overrides


def make_delivered_file(file_id, text, dataset="trades", name=None):
    return {
        "file_id": file_id,
        "dataset_name": dataset,
        "file_name": name or f"file{file_id}.csv",
        "received_at": START_TIME + timedelta(hours=file_id),
        "csv_text": text,
    }


def csv_text(dataset, rows, columns=None, line_terminator="\n"):
    """Serialize rows as CSV text with a header, using the given columns in order."""

    def format_cell(value):
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text

    columns = columns or list(dataset.headers)
    lines = [[dataset.headers.get(name, name) for name in columns]]
    lines += [[row.get(name) for name in columns] for row in rows]
    return "".join(",".join(map(format_cell, line)) + line_terminator for line in lines)


def generate_dirty_tables(seed=7):
    """Generate small tables with every known data quality issue, skewed so one key or duplicate is a third of the rows."""
    rng = random.Random(seed)
    trades = _generate_trades(rng)
    bars = _generate_bars(rng)
    scenarios = _generate_scenarios(rng)
    sessions = [
        ("Late", 20, 3),
        ("B", 2, 9),
        ("A", 2, 6),
        ("Never", 11, 11),
        ("Noon", 12, 15),
    ]
    return {
        "trade_log": trades,
        "trade_corrections": _generate_corrections(rng),
        "price_bars": bars,
        "risk_scenarios": scenarios,
        "source_files": _generate_delivered_files(rng, trades, bars, scenarios),
        "session_hours": [
            dict(zip(("session_name", "open_hour", "close_hour"), session))
            for session in sessions
        ],
    }


def _inject_faults(rng, rows, faults, fault_rate=0.02):
    for row in rows:
        for column, values in faults.items():
            if rng.random() < fault_rate:
                row[column] = rng.choice(values)
    return rows


def _generate_trade(rng, trade_id):
    pair = rng.choice(["EUR/USD", *SUPPORTED_PAIRS])
    price = 1.25 if pair.endswith("USD") else 128.0
    row = make_trade(
        trade_id,
        minute=rng.choice(
            [rng.uniform(-70000, 30000), rng.uniform(0, 600), 150 + rng.random() / 60]
        ),
        pair_name=rng.choice([pair, pair, pair.lower(), f"\u00a0{pair}\t\u3000"]),
        strategy_name=rng.choice(
            ["Hot", "Hot", f"S{rng.randrange(25)}", rng.choice(EDGE_CASE_NAMES)]
        ),
        signal_type=rng.choice(
            ["BUY", "STRONG_BUY", "SELL", "STRONG_SELL", "SELL ", None]
        ),
        direction=rng.choice(["LONG", "SHORT", " long\n", "\u017fhort"]),
        entry_price=price,
        exit_price=price * (1 + rng.gauss(0.0002, 0.002)),
        position_size=rng.choice([1e3, 1e5]),
        pnl=rng.gauss(0, 100),
        commission=rng.choice([0.0, 7.0, -1.0]),
        is_open=rng.choice([False] * 6 + [True, None]),
    )
    return row | {
        "logged_at": row["logged_at"] + timedelta(days=rng.choice([0, 0, 0, 45]))
    }


def _generate_trades(rng):
    edge_values = [None, NAN, INF, -INF, 0.0, -0.0, -1.0]
    faults = dict.fromkeys(
        ["entry_price", "exit_price", "position_size", "commission"], edge_values
    )
    faults |= dict.fromkeys(["trade_id", "entry_time", "exit_time"], [None])
    faults |= {
        "pair_name": ["EUR/GBP", "eur / usd", " ", None],
        "direction": ["FLAT", "fl\u00e4t", None],
    }
    faults |= {"pnl": [None, NAN, INF], "pnl_pips": [NAN], "holding_days": [NAN]}
    rows = _inject_faults(
        rng,
        [
            _generate_trade(rng, rng.choice([7, *rng.sample(range(300), 5)]))
            for _ in range(420)
        ],
        faults,
    )
    rows += [
        make_trade(900 + n, net=-7, strategy_name=f"Tied{n}", signal_type="STRONG_BUY")
        for n in range(20)
    ]
    rows += [
        make_trade(950, net=0, strategy_name="Flat"),
        make_trade(2**63 - 1, net=3),
        make_trade(None, net=-3),
        make_trade(-5, net=1),
    ]
    rows += [
        make_trade(960, pnl=NAN),
        make_trade(960, pnl=None),
        make_trade(960, net=4),
    ]
    rows += [make_trade(None, is_open=True, exit_price=None, exit_time=None)] * 2
    rows += [make_trade(7, net=0.25, minute=150, strategy_name="Hot")] * 220
    rng.shuffle(rows)
    return rows


def _generate_corrections(rng):
    rows = []
    for correction_id in range(60):
        payload = _generate_trade(
            rng, rng.choice([7, rng.randrange(40), 2**40 + rng.randrange(5)])
        )
        if rng.random() < 0.3:
            payload = {
                "trade_id": payload["trade_id"],
                "logged_at": payload["logged_at"],
                "is_cancelled": True,
            }
        row = {"correction_id": correction_id, "is_cancelled": False} | payload
        rows += _inject_faults(
            rng, [row], {"pnl": [NAN], "exit_price": [None]}, 0.2
        ) * rng.choice([1, 1, 3])
    return rows


def _generate_bars(rng):
    rows = []
    series = [
        (1, "EUR/USD", 260),
        (2, "EUR/USD", 70),
        (1, "USD/JPY", 60),
        (2, "eur/usd\u3000", 5),
        (3, "", 2),
    ]
    for feed_id, pair, count in series:
        hour, close = -rng.randrange(300), 1.25 if pair != "USD/JPY" else 128.0
        for _ in range(count):
            hour += rng.choice([1] * 12 + [0.25, 1.0001, 2, 49])
            close *= 1 + rng.gauss(0, 0.001)
            rows.append(
                make_bar(
                    hour,
                    close,
                    feed_id=feed_id,
                    pair_name=pair,
                    volume=float(rng.randrange(500)),
                )
            )
            if rng.random() < 0.15:
                revised_at = rows[-1]["received_at"] + timedelta(
                    days=rng.choice([0, 30])
                )
                revision = {
                    "close_price": close * rng.choice([1, 1.001]),
                    "open_price": close,
                    "received_at": revised_at,
                }
                rows.append(rows[-1] | revision)
    faults = {
        "bar_time": [None],
        "pair_name": [None],
        "close_price": [0.0, -1.0, NAN],
        "volume": [None, INF],
    }
    rows = _inject_faults(rng, rows, faults) + [
        make_bar(hour, 0.5, feed_id=4, pair_name="AUD/USD") for hour in range(40)
    ]
    rows += [make_bar(2)] * 200
    rng.shuffle(rows)
    return rows


def _generate_scenarios(rng):
    def sample_scenario(run_id, **overrides):
        shocks = [rng.gauss(0, scale) for scale in (0.01, 0.05, 0.03)]
        pair_pnls = {
            "eurusd_pnl": round(-2e6 * shocks[0] + rng.gauss(500, 4000), 2),
            "usdjpy_pnl": round(
                1e6 * shocks[0] + 1e5 * shocks[1] + rng.gauss(0, 3000), 2
            ),
            "gbpusd_pnl": round(rng.gauss(0, 1000) / max(rng.random(), 0.02), 2),
        }
        return (
            make_scenario(
                rng.randrange(-50, 400),
                sum(pair_pnls.values()),
                shocks,
                run_id=run_id,
                **pair_pnls,
            )
            | overrides
        )

    rows = [sample_scenario(1) for _ in range(300)]
    rows = _inject_faults(
        rng,
        rows,
        {
            "scenario_id": [None],
            "vol_shock": [None, NAN],
            "portfolio_pnl": [INF, NAN, 1.0],
        },
    )
    rows += [sample_scenario(2)] + [
        sample_scenario(3, vol_shock=rng.choice([0.0, -0.0])) for _ in range(21)
    ]
    rows += [sample_scenario(4, portfolio_pnl=0.1) for _ in range(9)] + [
        sample_scenario(5, portfolio_pnl=0.0) for _ in range(4)
    ]
    rows += [
        sample_scenario(
            6, portfolio_pnl=max(-100.0, rng.gauss(0, 200)), parallel_shift=0.1
        )
        for _ in range(101)
    ]
    rows += [sample_scenario(7), sample_scenario(7)] + [sample_scenario(1)] * 200
    rng.shuffle(rows)
    return rows


def _generate_delivered_files(rng, trades, bars, scenarios):
    edge_values_by_type = {
        "double": [
            "1d",
            "Infinity",
            "1e999",
            "0x10",
            "1,5",
            " NA",
            " ",
            "NA",
            "nan",
            " 1.5 ",
            "+.5e1",
            "2.",
            "\t1",
            "\u0661",
        ],
        "bigint": ["1.0", "9223372036854775808", "+12", " -3 ", "N/A"],
        "boolean": ["yes", "1", "TRUE", " false ", "null"],
        "timestamp_ntz": [
            "2024-02-30",
            "2024-02-29",
            "2024-1-5",
            "2024",
            "2024-03-10T02:30:00.9999999",
            "2024-03-10 24:00:00",
            "2024-03-10 10:00",
            "2024-03-10 10:00:00Z",
            "2024-03-10 10:00:60",
            "0000-01-01",
            " 2024-03-01 ",
        ],
        "string": ["NULL", " NA"],
    }
    payloads = []
    for dataset, rows in zip(DATASETS, (trades, bars, scenarios)):
        rows = [row for row in rows if "\n" not in (row.get("strategy_name") or "")]
        faults = {
            field.name: edge_values_by_type[field.dtype] for field in dataset.fields
        }
        schema_columns, extra_columns = list(dataset.headers), [
            "Desk",
            "desk",
            "broker_ref",
            "BrokerRef",
            "net_pnl_usd",
            "FileID",
        ]
        extra_values = ["north", " north", "NA", None, 'a,"b"']
        rows = [
            row | {name: extra_values[(n + len(name)) % 5] for name in extra_columns}
            for n, row in enumerate(rows)
        ]

        def make_dirty_csv(
            columns=None,
            line_terminator="\n",
            rows=rows,
            faults=faults,
            dataset=dataset,
        ):
            records = _inject_faults(
                rng, [dict(row) for row in rng.sample(rows, 40)], faults, 0.06
            )
            return csv_text(dataset, records, columns, line_terminator)

        first_header = dataset.fields[0].header
        variants = [
            make_dirty_csv(),
            make_dirty_csv(
                [*rng.sample(schema_columns, len(schema_columns)), *extra_columns]
            ),
            "\ufeff\r\n" + make_dirty_csv(line_terminator="\r\n\r\n"),
            make_dirty_csv([*schema_columns, first_header]).replace(
                first_header, f'" {first_header}\t"', 1
            )
            + '1,2\n,,,\n"","NA"\n \n'
            + "9," * 40,
            make_dirty_csv() + make_dirty_csv(),
            make_dirty_csv(schema_columns[1:]),
            make_dirty_csv().replace(first_header, first_header.lower(), 1),
            csv_text(dataset, []),
            "",
            "\n\n",
            None,
        ]
        payloads += [(variant, dataset.name) for variant in variants]
    files = [
        make_delivered_file(10 + index, *payload)
        for index, payload in enumerate(payloads)
    ]
    files += [files[0] | {"file_id": 1, "received_at": START_TIME + timedelta(days=9)}]
    files += [files[0] | {"file_id": 2, "file_name": "b"}]
    files += [
        files[index] | {"file_id": 100 + offset}
        for offset, index in enumerate([1] * 15 + [5, 10])
    ]
    return [
        *files,
        make_delivered_file(200, csv_text(TRADES, [make_trade()] * 2), "Trades"),
    ]
