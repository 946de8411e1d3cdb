-- One row per runner and feature. Its unfilled value is in `number` or `category`, according to its role.
-- uses: wide_features
SELECT runner_id, feature, 'categorical' AS role, category, NULL AS number, (category IS NULL)::BIGINT AS flag
FROM (SELECT runner_id, COLUMNS('track_code|race_type|course_surface|track_conditions') FROM wide_features)
UNPIVOT INCLUDE NULLS (category FOR feature IN (COLUMNS(* EXCLUDE (runner_id))))
UNION ALL
SELECT runner_id, feature, 'continuous', NULL, number, (number IS NULL)::BIGINT
FROM (
    SELECT runner_id,
           COLUMNS(lambda c:
               c NOT SIMILAR TO '.*(runner_id|track_code|race_type|course_surface|track_conditions)')::DOUBLE
    FROM wide_features)
UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (runner_id))))
