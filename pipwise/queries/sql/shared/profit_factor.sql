coalesce(coalesce(sum(net) FILTER (net > 0), 0) / sum(-net) FILTER (net < 0), 'inf'::DOUBLE)
