-- uses: running_history as history, past_runners as runners, feature_cells, finish_labels
SELECT split, c.* FROM feature_cells c JOIN finish_labels ON entry_id = runner_id
