(SELECT position, metric, CASE WHEN scenarios > 0 OR position = 1 THEN figure END AS metric_value
 FROM (SELECT scenarios, unnest(range(1, 13))::INTEGER AS position,
              unnest(['Total Monte Carlo Scenarios', 'Expected Portfolio PnL USD', 'Median Portfolio PnL USD',
                      'Portfolio PnL Volatility USD', 'Probability of Loss Percent', 'Probability of Profit Percent',
                      'Worst Scenario PnL USD', 'Best Scenario PnL USD', 'VaR 95 Percent USD', 'CVaR 95 Percent USD',
                      'VaR 99 Percent USD', 'CVaR 99 Percent USD']) AS metric,
              unnest([scenarios::DOUBLE, expected_pnl_usd, median_pnl_usd, volatility_usd, loss_probability_pct,
                      profit_probability_pct, worst_pnl_usd, best_pnl_usd, var_95_usd, cvar_95_usd, var_99_usd,
                      cvar_99_usd]) AS figure
       FROM (SELECT @risk_metrics FROM @pooled_cutoffs)))
