-- uses: running_history as history, past_runners as runners, wide_features
SELECT runner_id AS entry_id, (COLUMNS(* EXCLUDE (runner_id)) IS NULL)::BIGINT AS "\0_is_null" FROM wide_features
