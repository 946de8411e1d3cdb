-- uses: prior_days_history as history, past_runners as runners, feature_cells, finish_labels
SELECT split, target_place AS target, race_date, track_code, race_number, c.*
FROM feature_cells c JOIN finish_labels ON entry_id = runner_id
