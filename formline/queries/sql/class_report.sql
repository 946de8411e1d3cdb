-- The classification report of each `predictor` in `predictions`.
WITH classes AS (
    SELECT predictor, class::VARCHAR AS label,
           coalesce(avg((target = class)::INT) FILTER (target_prediction = class), 0) AS "precision",
           coalesce(avg((target_prediction = class)::INT) FILTER (target = class), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           count(*) FILTER (target = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM predictions WHERE target IN (0, 1) AND target_prediction IN (0, 1))
    WHERE class IN (target, target_prediction)
    GROUP BY predictor, class
)
SELECT * FROM classes
UNION ALL
SELECT predictor, 'macro avg', avg("precision"), avg(recall), avg(f1),
       sum(support)::BIGINT FROM classes GROUP BY predictor
UNION ALL
SELECT predictor, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM classes
GROUP BY predictor
