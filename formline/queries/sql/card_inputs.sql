-- uses: card_runners as runners, model_inputs
SELECT card_row_id, card_id, race_date, race_number, horse_name, program_number, i.* EXCLUDE (runner_id),
       0::BIGINT AS target
FROM model_inputs i JOIN runners USING (runner_id)
