SELECT * FROM @risk_metric_rows
