unnest(['eurusd_pnl', 'usdjpy_pnl', 'gbpusd_pnl', 'portfolio_pnl']) AS pnl_column,
unnest([eurusd_pnl, usdjpy_pnl, gbpusd_pnl, portfolio_pnl]) AS y
