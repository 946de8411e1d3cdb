-- uses: past_runners as runners, model_inputs, finish_labels
SELECT entry_id, race_date, race_number, horse_name, i.* EXCLUDE (runner_id), target_place AS target, split
FROM model_inputs i JOIN finish_labels ON entry_id = runner_id
