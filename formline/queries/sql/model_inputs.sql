-- uses: filled_features as features, packed_features, feature_cells
SELECT *
FROM packed_features
JOIN (SELECT runner_id, list(flag ORDER BY feature || '_is_null') AS null_flags FROM feature_cells GROUP BY runner_id)
    USING (runner_id)
