(SELECT *, unnest(['ParallelShift', 'VolShock', 'CorrShock']) AS risk_factor,
        unnest([parallel_shift, vol_shock, corr_shock]) AS x
 FROM @scenarios)
