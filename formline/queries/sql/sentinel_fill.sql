-- uses: running_history as history, past_runners as runners, filled_features
SELECT * RENAME (runner_id AS entry_id) FROM filled_features
