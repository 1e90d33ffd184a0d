CASE WHEN r > 0 THEN 'Positive' WHEN r < 0 THEN 'Negative' ELSE 'Neutral' END AS relationship_direction,
CASE WHEN abs(r) >= 0.7 THEN 'Strong' WHEN abs(r) >= 0.4 THEN 'Moderate' WHEN abs(r) >= 0.2 THEN 'Weak'
     ELSE 'Very Weak' END AS relationship_strength
