"""Validate the models against brute-force reference fits and holdout data."""

from datetime import timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from pipwise.models.allocation import min_cvar_weights
from pipwise.models.clusters import tail_scenario_clusters
from pipwise.models.factor_model import multi_factor_model
from pipwise.models.tail_model import tail_quantile_model
from pipwise.models.win_model import score_later_trades
from pipwise.operators.normalization import price_trades
from pipwise.queries import models
from pipwise.schemas import COMPONENTS, SHOCKS
from tests.helpers import single_row, run_sql, sorted_tuples
from tests.made_up import START_TIME, make_df, make_scenario, make_trade


def load_valid_scenarios(data_dir):
    return run_sql(data_dir, "SELECT * FROM @scenarios").to_pandas()


def make_scenarios_df(spark, shocks, pnls):
    return make_df(
        spark,
        "risk_scenarios",
        [make_scenario(n, *row) for n, row in enumerate(zip(pnls, shocks))],
    )


def add_intercept(predictors):
    return np.column_stack([np.ones(len(predictors)), predictors])


def test_multi_factor_model_matches_least_squares(data):
    scenarios = load_valid_scenarios(data[1])
    is_test = (scenarios.scenario_id % 5 == 0).to_numpy()
    x = add_intercept(scenarios[list(SHOCKS)])
    y = scenarios.portfolio_pnl.to_numpy()
    coefs = np.linalg.lstsq(x[~is_test], y[~is_test])[0]
    mse = np.mean((y - x @ coefs)[is_test] ** 2)
    expected = [
        sum(~is_test),
        sum(is_test),
        coefs[0],
        *coefs[1:] / 100,
        mse**0.5,
        1 - mse / y[is_test].var(),
    ]
    assert list(single_row(models.multi_factor_model(*data)).values()) == pytest.approx(
        expected, rel=1e-8
    )


@pytest.mark.parametrize(
    "third", [lambda a, b: 0.1, lambda a, b: 0.3 * a - b], ids=["constant", "collinear"]
)
def test_multi_factor_model_returns_nulls_when_rank_deficient(spark, third):
    shocks = [
        (a, b, third(a, b)) for a, b in np.random.default_rng(0).normal(size=(20, 2))
    ]
    assert sorted_tuples(
        multi_factor_model(make_scenarios_df(spark, shocks, range(20)))
    ) == [(16, 4, *[None] * 6)]


def test_price_forecast_matches_least_squares_per_series(data):
    expected = []
    series = (
        run_sql(data[1], "SELECT * FROM @returns ORDER BY bar_time")
        .to_pandas()
        .groupby(["feed_id", "pair_name"])
    )
    for key, bars in series:
        returns = bars.bar_return.to_numpy()[1:]
        last_close = bars.close_price.iloc[-1]
        if len(returns) < 33:
            continue
        x, y = (
            add_intercept(np.lib.stride_tricks.sliding_window_view(returns, 3)),
            returns[3:],
        )
        train_size = 4 * len(y) // 5
        coefs, _, rank, _ = np.linalg.lstsq(x[:train_size], y[:train_size])
        rmses = [
            np.sqrt(np.mean(residuals[train_size:] ** 2))
            for residuals in (y - x[:-1] @ coefs, y)
        ]
        if rank == 4:
            expected.append(
                (
                    *key,
                    train_size,
                    len(y) - train_size,
                    *rmses,
                    last_close,
                    last_close * (1 + x[-1] @ coefs),
                )
            )
    assert len(expected) >= 3
    actual = sorted_tuples(models.price_forecast(*data))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4:] for row in actual] == [
        pytest.approx(row[4:], rel=1e-8) for row in expected
    ]


def pinball_loss(residuals):
    return np.mean(np.where(residuals > 0, 0.05, -0.95) * residuals, axis=-1)


def check_quantile_model(model_df, x, y, reference_loss):
    count, *coefs, loss, pct_below = single_row(model_df).values()
    residuals = y - add_intercept(x) @ coefs
    assert (count, loss) == pytest.approx(
        (len(y), pinball_loss(residuals)), rel=1e-12, abs=1e-9
    )
    assert (
        100 * np.mean(residuals < -1e-9) - 1e-9
        <= pct_below
        <= 100 * np.mean(residuals < 1e-9) + 1e-9
    )
    assert loss <= 1.001 * reference_loss + 1e-8


def test_quantile_model_is_no_worse_than_iteratively_reweighted_least_squares(data):
    scenarios = load_valid_scenarios(data[1])
    x = add_intercept(scenarios[list(SHOCKS)])
    y = scenarios.portfolio_pnl.to_numpy()
    coefs = np.zeros(4)
    for _ in range(1500):
        weights = 1 / (np.abs(y - x @ coefs) + 1e-6)
        coefs = np.linalg.solve(x.T @ (x * weights[:, None]), x.T @ (weights * y - 0.9))
    check_quantile_model(
        models.tail_quantile_model(*data), x[:, 1:], y, pinball_loss(y - x @ coefs)
    )


@pytest.mark.parametrize(
    "case",
    [
        "heavy tails",
        "outlier",
        "redundant factors",
        "exact plane",
        "two rows",
        "one row",
    ],
)
def test_quantile_model_matches_exhaustive_search(spark, case):
    rng = np.random.default_rng(2)
    x = rng.standard_t(2, size=({"two rows": 2, "one row": 1}.get(case, 22), 3)) / 100
    y = x @ [-1e6, 2e5, 0] + (
        0 if case == "exact plane" else 1000 * rng.standard_t(2, len(x))
    )
    if case == "outlier":
        x[0], y[1] = 50, -1e9
    if case == "redundant factors":
        x[:, 1], x[:, 2] = 2 * x[:, 0], 0.1
    row_subsets = np.array(
        list(combinations(range(len(x)), np.linalg.matrix_rank(add_intercept(x))))
    )
    candidate_coefs = (
        np.linalg.pinv(add_intercept(x)[row_subsets], 1e-12) @ y[row_subsets][..., None]
    )[..., 0]
    min_loss = pinball_loss(y - candidate_coefs @ add_intercept(x).T).min()
    check_quantile_model(
        tail_quantile_model(make_scenarios_df(spark, x, y)), x, y, min_loss
    )


def check_weights(result_df, pnls):
    def compute_cvar(weights):
        return -np.sort(pnls @ weights)[: (len(pnls) - 1) // 20 + 1].mean()

    best_weights = np.ones(3)
    for radius in 3 * 0.3 ** np.arange(9):
        offsets = np.linspace(-radius, radius, 19)
        candidates = (
            np.clip(best_weights + [a, b, -a - b], 0, None)
            for a in offsets
            for b in offsets
        )
        best_weights = min(
            (3 * weights / weights.sum() for weights in candidates), key=compute_cvar
        )

    count, current_cvar, *weights, optimized_cvar = single_row(result_df).values()
    assert min(weights) >= 0
    assert (count, sum(weights)) == pytest.approx((len(pnls), 3))
    assert (current_cvar, optimized_cvar) == pytest.approx(
        (compute_cvar(np.ones(3)), compute_cvar(np.array(weights)))
    )
    assert optimized_cvar <= min(
        current_cvar,
        compute_cvar(best_weights) + 0.001 * abs(compute_cvar(best_weights)) + 1e-9,
    )


def test_min_cvar_weights_are_no_worse_than_grid_search(data):
    check_weights(
        models.min_cvar_weights(*data),
        load_valid_scenarios(data[1])[list(COMPONENTS)].to_numpy(),
    )


@pytest.mark.parametrize(
    "case",
    ["only gains", "idle position", "hedge", "unlike sizes", "one row", "all zero"],
)
def test_min_cvar_weights_edge_cases(spark, case):
    noise = np.random.default_rng(4).normal(size=(90, 3))
    pnls = {
        "only gains": noise + [9, 10, 10],
        "idle position": noise * [1, 0, 1],
        "hedge": noise[:, [0, 0, 1]] * [1, -2, 1] + 1,
        "unlike sizes": noise * [1e6, 1, 1e3],
        "one row": noise[:1],
        "all zero": 0 * noise,
    }[case]
    rows = [make_scenario(**dict(zip(COMPONENTS, row))) for row in pnls]
    check_weights(min_cvar_weights(make_df(spark, "risk_scenarios", rows)), pnls)


def squared_distances_to_centroids(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_tail_clusters_converge_close_to_best_kmeans_restart(data):
    scenarios = load_valid_scenarios(data[1])
    clustered = models.tail_scenario_clusters(*data).toPandas()
    tail = scenarios[
        scenarios.portfolio_pnl <= np.percentile(scenarios.portfolio_pnl, 5)
    ]
    assert sorted(clustered.portfolio_pnl) == sorted(tail.portfolio_pnl)
    assert set(clustered.cluster_id) == {0, 1, 2, 3}

    points = (clustered[list(SHOCKS)] / scenarios[list(SHOCKS)].std()).to_numpy()
    distances = squared_distances_to_centroids(points, clustered.cluster_id.to_numpy())
    assigned_distances = distances[np.arange(len(points)), clustered.cluster_id]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.98

    rng = np.random.default_rng(0)
    for _ in range(100):
        labels = (
            ((points[:, None] - rng.choice(points, 4)) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(20):
            labels = squared_distances_to_centroids(points, labels).argmin(axis=1)
        assert (
            assigned_distances.sum()
            <= 1.05 * squared_distances_to_centroids(points, labels).min(axis=1).sum()
        )


@pytest.mark.parametrize(
    "shifts",
    [[0.1], [0.1, 0.2, 0.7], [0, 1e-9, 2e-9, 5], [0, 1e-9, 5, 5 + 1e-9, 5 + 3e-9]],
)
def test_cluster_count_is_min_of_four_and_distinct_points(spark, shifts):
    shocks = [(shift, 0.1, 0.1) for shift in shifts] * 3
    clustered_df = tail_scenario_clusters(
        make_scenarios_df(spark, shocks, [-1] * len(shocks))
    )
    assignments = set(sorted_tuples(clustered_df, "parallel_shift", "cluster_id"))
    assert len(assignments) == len(shifts)
    assert {cluster for _, cluster in assignments} == set(range(min(4, len(shifts))))


def area_under_roc(is_win, score):
    wins = is_win.sum()
    return (pd.Series(score).rank()[is_win].sum() - wins * (wins + 1) / 2) / (
        wins * (len(is_win) - wins)
    )


def test_win_model_holdout_auc_is_no_worse_than_win_rate_baseline(spark, desk_dir):
    trades = run_sql(desk_dir, "SELECT *, net > 0 AS is_win FROM @trades").to_pandas()
    feature_defaults = {"signal_type": "(none)", "strategy_name": "(none)"}
    is_train = trades.exit_time < "2024-03-01"
    train = trades[is_train].fillna(feature_defaults)
    scored = models.trade_win_model(spark, desk_dir).toPandas().fillna(feature_defaults)
    baseline = sum(
        scored[name].map(train.groupby(name).is_win.mean()).fillna(train.is_win.mean())
        for name in feature_defaults
    )
    assert len(scored) == (~is_train & (trades.entry_time >= "2024-03-01")).sum()
    assert scored.win_probability.between(0, 1).all()
    assert (
        area_under_roc(scored.is_win, scored.win_probability)
        >= area_under_roc(scored.is_win, baseline)
        > 0.55
    )


def test_win_model_has_no_target_leakage(strained):
    def score_holdout(holdout_pnl):
        train = [make_trade(n, 1, strategy_name="Good") for n in range(9)]
        train += [make_trade(n, -1, strategy_name=None) for n in range(9)]
        holdout = [
            make_trade(n, holdout_pnl, 9000, strategy_name=name)
            for n, name in enumerate(["Good", "New", None])
        ]
        scored_df = score_later_trades(
            price_trades(make_df(strained, "trade_log", train + holdout)),
            START_TIME + timedelta(days=1),
        )
        return [
            probability
            for _, probability in sorted_tuples(
                scored_df, "trade_id", "win_probability"
            )
        ]

    good_score, unseen_score, null_strategy_score = score_holdout(5)
    assert good_score > unseen_score == 0.5 > null_strategy_score
    assert score_holdout(-5) == [good_score, unseen_score, null_strategy_score]


def test_models_handle_empty_input(spark, empty_dir):
    assert sorted_tuples(models.multi_factor_model(spark, empty_dir)) == [
        (0, 0, *[None] * 6)
    ]
    for query in (
        models.tail_quantile_model,
        models.tail_scenario_clusters,
        models.min_cvar_weights,
        models.trade_win_model,
        models.price_forecast,
    ):
        assert query(spark, empty_dir).isEmpty()
