WITH ids AS (SELECT min(scenario_id)::HUGEINT AS low, max(scenario_id)::HUGEINT AS high FROM risk_scenarios)
SELECT * FROM @scenarios
WHERE scenario_id BETWEEN (SELECT low + (high - low) // 4 FROM ids) AND (SELECT high - (high - low) // 4 FROM ids)
