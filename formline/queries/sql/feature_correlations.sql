-- uses: leak_free_cells
WITH cells AS (
    SELECT runner_id, feature, number FROM leak_free_cells WHERE split = 'train' AND role = 'continuous'
    UNION
    SELECT runner_id, 'target', target FROM leak_free_cells WHERE split = 'train'
), pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.number + 0 * b.number AS x, b.number + 0 * a.number AS y
    FROM cells a JOIN cells b ON a.runner_id = b.runner_id AND a.feature < b.feature
)
SELECT feature_a, feature_b, count(x) AS samples,
       CASE WHEN max(x) - min(x) > 1e-9 AND max(y) - min(y) > 1e-9 THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY ALL
