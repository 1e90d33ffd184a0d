"""Ingest and deduplicate trade files as they arrive, recording each file's outcome in a ledger.

Files with the same name and text share a fingerprint, and only the first to arrive is parsed. Regardless of arrival
order, the ledger treats the lowest file ID as canonical and marks the duplicates 'RESENT'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pipwise.functions.numbers import total
from pipwise.functions.sql import aggregate, create_empty_df, extend, literal
from pipwise.operators.normalization import normalize_trades, price_trades
from pipwise.operators.screening import screen_trades
from pipwise.plans.joins import join_lookup, join_aggregates, union_by_name
from pipwise.runtime import cached, checkpoint, run_concurrently
from pipwise.schemas import NET, TRADES
from pipwise.sources.deliveries import TableDelivery, is_complete
from pipwise.sources.readers import incomplete_files, typed_records
from pipwise.sources.stored import StoredTable
from pipwise.streaming.sinks import LiveJob, start_foreach_batch

_FINGERPRINT = (
    "sha2(concat(sha2(file_name, 256), coalesce(sha2(csv_text, 256), '')), 256)"
)
_LEDGER_ENTRY_COLUMNS = ("file_id", "file_name", "fingerprint")

# The ledger's outcome columns, with their default values for resent files.
_RESENT_DEFAULTS = {
    "status": "'RESENT'",
    "loaded_trades": "0L",
    "rejected_records": "0L",
    NET: "0D",
}

_LEDGER_SCHEMA = (
    "file_id bigint, file_name string, fingerprint string, status string, loaded_trades bigint,"
    f" rejected_records bigint, {NET} double, parsed_file_id bigint"
)


def ingest(source_files: DataFrame, folder: str, every: str | None = None) -> LiveJob:
    """Maintain the ledger in `table`, and append to `trades`, `rejected_records` and `failed_files`.

    Appended rows carry the ID of the parsed file, recorded in the ledger as `parsed_file_id`. The ledger is
    committed last, so a batch replayed after a restart makes the same deduplication decisions.
    """
    spark = source_files.sparkSession
    empty_delivery = TableDelivery.read(create_empty_df(spark, source_files.schema))
    output_tables = {
        name: StoredTable.open_or_create(spark, f"{folder}/{name}", df.schema)
        for name, df in _build_outputs(
            empty_delivery, typed_records(empty_delivery, TRADES)
        ).items()
    }
    ledger_table = StoredTable.open_or_create(
        spark, f"{folder}/table", _LEDGER_SCHEMA, ["file_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if ledger_table.has_reached(batch_id):
            return
        incoming_df = checkpoint(
            extend(batch_df, {"fingerprint": _FINGERPRINT}).select(
                *_LEDGER_ENTRY_COLUMNS
            )
        )
        deduped_df = aggregate(
            incoming_df, ["fingerprint"], {"file_id": "min(file_id)"}
        )
        existing_df = ledger_table.look_up(
            lambda df: df.join(deduped_df, "fingerprint", "left_semi")
        )
        existing_df = checkpoint(existing_df.filter("status != 'RESENT'"))
        new_file_ids_df = deduped_df.join(
            existing_df, "fingerprint", "left_anti"
        ).select("file_id")
        delivery = TableDelivery.read(
            join_lookup(batch_df, new_file_ids_df, ["file_id"], "left_semi")
        )
        with cached(typed_records(delivery, TRADES)) as records_df:
            append_tasks = {
                name: lambda name=name, df=df: output_tables[name].append(df, batch_id)
                for name, df in _build_outputs(delivery, records_df).items()
            }
            results = run_concurrently(
                spark,
                entries=lambda: checkpoint(
                    _build_ledger_entries(incoming_df, delivery, records_df)
                ),
                **append_tasks,
            )
        ledger_table.append(
            _reconcile_ledger(existing_df, results["entries"]), batch_id
        )

    trade_files_df = source_files.filter(f"dataset_name = {literal(TRADES.name)}")
    return start_foreach_batch(
        trade_files_df, process_batch, ledger_table, folder, every
    )


def _build_outputs(
    delivery: TableDelivery, records_df: DataFrame
) -> dict[str, DataFrame]:
    return {
        "trades": normalize_trades(records_df),
        "rejected_records": screen_trades(records_df).rejected,
        "failed_files": incomplete_files(delivery, TRADES),
    }


def _build_ledger_entries(
    incoming_df: DataFrame, delivery: TableDelivery, records_df: DataFrame
) -> DataFrame:
    """Build one ledger row per incoming file, with the load outcome for parsed files and 'RESENT' for duplicates."""
    status_expr = f"IF({is_complete(TRADES)}, 'LOADED', 'FAILED') AS status"
    entries_df = join_aggregates(
        [
            incoming_df,
            delivery.files.selectExpr(
                "file_id", status_expr, "file_id AS parsed_file_id"
            ),
            aggregate(records_df, ["file_id"], {"records": "count(*)"}),
            aggregate(
                price_trades(records_df),
                ["file_id"],
                {"loaded_trades": "count(*)", NET: total(NET)},
            ),
        ],
        ["file_id"],
    )
    entries_df = extend(
        entries_df, {"rejected_records": "records - coalesce(loaded_trades, 0)"}
    ).drop("records")
    return _fill_resent_defaults(entries_df)


def _reconcile_ledger(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the new ledger entries, plus existing ones that become 'RESENT' because a duplicate has a lower file ID.

    The join key is the file ID rather than the fingerprint, so heavily duplicated files can't cause skew.
    """
    entries_df = union_by_name([existing_df, extend(new_df, {"is_new": "true"})])
    outcome_exprs = {
        name: f"max_by({name}, parsed_file_id)"
        for name in (*_RESENT_DEFAULTS, "parsed_file_id")
    }
    canonical_df = aggregate(
        entries_df, ["fingerprint"], {"file_id": "min(file_id)"} | outcome_exprs
    ).drop("fingerprint")
    reconciled_df = entries_df.select(*_LEDGER_ENTRY_COLUMNS, "is_new").join(
        canonical_df, "file_id", "left"
    )
    return _fill_resent_defaults(
        reconciled_df.filter("is_new OR status IS NULL").drop("is_new")
    )


def _fill_resent_defaults(entries_df: DataFrame) -> DataFrame:
    return extend(
        entries_df,
        {
            name: f"coalesce({name}, {default})"
            for name, default in _RESENT_DEFAULTS.items()
        },
    )
