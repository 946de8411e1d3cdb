SELECT model_name, threshold_pct, target, (probability > threshold_pct / 100)::INT AS target_prediction
FROM (SELECT *, unnest(range(101)) AS threshold_pct FROM scored_entries WHERE probability BETWEEN 0 AND 1)
