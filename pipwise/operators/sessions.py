"""Trading session analysis: label trades with the session open at exit and report performance by session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipwise.functions.measures import select_trade_measures
from pipwise.functions.numbers import percent
from pipwise.functions.sql import aggregate, extend
from pipwise.operators.performance import group_performance
from pipwise.operators.ranking import compare_groups
from pipwise.plans.joins import union_by_name
from pipwise.schemas import NET

HOURS_PER_DAY = 24


def time_dimension(sessions: DataFrame) -> DataFrame:
    """Build the time dimension: one row per hour of the day, with the most recently opened session and an overlap flag.

    A session covers [`open_hour`, `close_hour`) and may span midnight.
    """
    hours_since_open = f"pmod(hour_of_day - open_hour, {HOURS_PER_DAY})"
    session_length = (
        f"close_hour - open_hour + IF(close_hour < open_hour, {HOURS_PER_DAY}, 0)"
    )
    open_hours = (
        sessions.selectExpr(
            "*", f"explode(sequence(0, {HOURS_PER_DAY - 1})) AS hour_of_day"
        )
        .filter(f"{hours_since_open} < {session_length}")
        .selectExpr(
            "hour_of_day",
            f"struct({hours_since_open} AS since_open, session_name) AS session",
        )
    )
    all_hours = sessions.sparkSession.range(HOURS_PER_DAY, numPartitions=1).selectExpr(
        "int(id) AS hour_of_day"
    )
    label_aggs = {
        "session_name": "min(session).session_name",
        "is_overlap": "count(session) > 1",
    }
    time_dim = aggregate(
        union_by_name([open_hours, all_hours]), ["hour_of_day"], label_aggs
    )
    return time_dim.selectExpr("hour_of_day AS time_key", "*")


def tag_sessions(
    trades: DataFrame, time_dim: DataFrame, time_col: str = "exit_time"
) -> DataFrame:
    """Left join the 24-row `time_dimension` on the hour of `time_col`. Null timestamps get null session columns."""
    return extend(trades, {"hour_of_day": f"hour({time_col})"}).join(
        F.broadcast(time_dim), "hour_of_day", "left"
    )


def session_heatmap(trades: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Return the trade count and net profit for each of the 24 exit hours, labelled with its session."""
    hourly_totals = aggregate(
        extend(trades, {"hour_of_day": "hour(exit_time)"}),
        ["hour_of_day"],
        select_trade_measures(NET, trades="total_trades"),
    )
    return time_dim.join(F.broadcast(hourly_totals), "hour_of_day", "left").selectExpr(
        "hour_of_day",
        "session_name",
        "is_overlap",
        "coalesce(trades, 0) AS trades",
        f"coalesce({NET}, 0) AS {NET}",
    )


def session_performance(tagged_trades: DataFrame) -> DataFrame:
    """Return ranked performance metrics per session. Each hour maps to one session, so there are at most 24."""
    return compare_groups(
        group_performance(tagged_trades, ["session_name"]), "session_name", bounded=True
    )


def overlap_performance(tagged_trades: DataFrame) -> DataFrame:
    """Return performance metrics for overlap and non-overlap hours."""
    return group_performance(tagged_trades, ["is_overlap"])


def overlap_premium(tagged_trades: DataFrame) -> DataFrame:
    """Return the excess mean net profit per trade in overlap hours, in USD and as a percentage of the non-overlap mean."""
    overlap_aggs = {
        "overlap_trades": "count_if(is_overlap)",
        "other_trades": "count_if(NOT is_overlap)",
        "overlap_mean_usd": f"avg(IF(is_overlap, {NET}, NULL))",
        "other_mean_usd": f"avg(IF(NOT is_overlap, {NET}, NULL))",
    }
    premium = "overlap_mean_usd - other_mean_usd"
    premium_exprs = {
        "premium_usd": premium,
        "premium_pct": percent(premium, "abs(other_mean_usd)"),
    }
    return extend(aggregate(tagged_trades, [], overlap_aggs), premium_exprs)
