-- uses: split_labels
SELECT target_type AS predictor, target, target_prediction
FROM split_labels
JOIN (SELECT target_type, (avg(target) > 0.5)::BIGINT AS target_prediction FROM split_labels
    WHERE split = 'train' GROUP BY ALL)
    USING (target_type)
WHERE split = 'eval'
