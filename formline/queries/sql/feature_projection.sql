-- uses: running_history as history, past_runners as runners, wide_features as features, packed_features
SELECT * RENAME (runner_id AS entry_id) FROM packed_features
