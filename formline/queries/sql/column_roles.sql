-- uses: training_cells
WITH inputs AS (
    SELECT runner_id, feature AS name, role, category, coalesce(number, -999) AS number FROM training_cells
    UNION ALL
    SELECT runner_id, feature || '_is_null', 'continuous', NULL, flag FROM training_cells
)
SELECT runner_id AS entry_id, list(number ORDER BY name) FILTER (role = 'continuous') AS continuous,
       list(category ORDER BY name) FILTER (role = 'categorical') AS categorical
FROM inputs
GROUP BY runner_id
