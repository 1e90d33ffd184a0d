WITH points AS (SELECT portfolio_pnl AS x, 40 AS bins FROM @scenarios),
markers AS (SELECT @risk_metrics, min(cutoff_95) AS cutoff FROM @pooled_cutoffs)
SELECT bin_number, left_edge, right_edge, count(x) AS scenarios, left_edge <= (SELECT cutoff FROM markers) AS is_tail,
       (SELECT expected_pnl_usd FROM markers) AS expected_pnl_usd,
       (SELECT loss_probability_pct FROM markers) AS loss_probability_pct,
       (SELECT cutoff FROM markers) AS cutoff_usd, (SELECT cvar_95_usd FROM markers) AS cvar_95_usd
FROM @binned_points GROUP BY 1, 2, 3
