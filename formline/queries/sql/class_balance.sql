-- uses: split_labels
WITH classes AS (
    SELECT target_type, split, target, count(*) AS class_count,
           sum(count(*)) OVER (PARTITION BY target_type, split)::BIGINT AS total_samples,
           class_count / total_samples AS class_frequency
    FROM split_labels
    GROUP BY target_type, split, target
)
SELECT *, max(class_frequency) OVER labels / min(class_frequency) OVER labels AS imbalance_ratio
FROM classes
WINDOW labels AS (PARTITION BY target_type, split)
