-- uses: class_balance
SELECT target_type, total_samples, imbalance_ratio,
       least(greatest(coalesce(max(class_frequency) FILTER (target = 0), 0), 0.1), 0.9) AS alpha,
       CASE WHEN imbalance_ratio <= 2 THEN 1 WHEN imbalance_ratio <= 5 THEN 2
            WHEN imbalance_ratio <= 10 THEN 3 ELSE 4 END::DOUBLE AS gamma
FROM class_balance
WHERE split = 'train'
GROUP BY target_type, total_samples, imbalance_ratio
