"""Trade-level streaming tables: the normalized log and the latest version of each trade."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pipwise.operators.normalization import normalize_trades
from pipwise.operators.screening import screen_trades
from pipwise.operators.versions import TRADE_KEY, latest_trades
from pipwise.runtime import run_concurrently
from pipwise.sources.stored import StoredTable
from pipwise.streaming.sinks import LiveJob, start_foreach_batch, start


def normalize(log: DataFrame, folder: str, every: str | None = None) -> LiveJob:
    """Append normalized valid trades to `table`, and invalid rows with their rejection reasons to `quarantine`.

    The job is stateless and needs no shuffle. The commit log of Spark's file sink ensures exactly-once output.
    """
    spark = log.sparkSession
    normalized_df = normalize_trades(log)
    queries = []
    for name, df in {
        "table": normalized_df,
        "quarantine": screen_trades(log).rejected,
    }.items():
        writer = df.writeStream.format("parquet").option("path", f"{folder}/{name}")
        queries.append(start(spark, writer, f"{folder}/checkpoint/{name}", every))
    return LiveJob(
        queries,
        lambda: spark.read.schema(normalized_df.schema).parquet(f"{folder}/table"),
    )


def keep_latest(log: DataFrame, folder: str, every: str | None = None) -> LiveJob:
    """Upsert the latest version of each trade into `table`. Rows with a null trade ID go to `unidentified`.

    No state store is needed: each batch appends its latest versions, and the highest `logged_at` takes precedence.
    """
    spark = log.sparkSession
    latest_table = StoredTable.open_or_create(
        spark, f"{folder}/table", log.schema, TRADE_KEY, version="logged_at"
    )
    unidentified_table = StoredTable.open_or_create(
        spark, f"{folder}/unidentified", log.schema
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            merge=lambda: latest_table.append(latest_trades(batch_df), batch_id),
            set_aside=lambda: unidentified_table.append(
                batch_df.filter("trade_id IS NULL"), batch_id
            ),
        )

    return start_foreach_batch(log, upsert_batch, latest_table, folder, every)
