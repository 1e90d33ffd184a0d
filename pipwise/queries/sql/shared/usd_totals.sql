sum(gross) AS gross_pnl_usd, sum(commission) AS commission_usd, sum(net) AS net_pnl_usd
