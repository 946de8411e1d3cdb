-- The measures of `predictions`, grouped by all its columns other than `target` and `target_prediction`.
WITH counts AS (
    SELECT * EXCLUDE (target, target_prediction),
           count(*) FILTER (target = 1 AND target_prediction = 1) AS tp,
           count(*) FILTER (target = 0 AND target_prediction = 1) AS fp,
           count(*) FILTER (target = 1 AND target_prediction = 0) AS fn,
           count(*) FILTER (target = 0 AND target_prediction = 0) AS tn,
           avg((target = target_prediction)::INT) AS accuracy,
           avg(target) * avg(target_prediction) + avg(1 - target) * avg(1 - target_prediction) AS chance
    FROM predictions
    WHERE target IN (0, 1) AND target_prediction IN (0, 1)
    GROUP BY ALL
)
SELECT * EXCLUDE (chance), (accuracy - chance) / nullif(1 - chance, 0) AS kappa,
       coalesce((tp * tn - fp * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc
FROM counts
