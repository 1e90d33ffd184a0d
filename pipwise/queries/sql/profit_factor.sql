SELECT signal_type, sum(greatest(net, 0)) AS winning_pnl_usd, sum(greatest(-net, 0)) AS losing_pnl_usd,
       @profit_factor AS profit_factor
FROM @trades GROUP BY signal_type
