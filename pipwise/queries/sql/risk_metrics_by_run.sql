SELECT run_id, @risk_metrics FROM @run_cutoffs GROUP BY run_id
