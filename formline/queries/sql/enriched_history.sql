-- uses: pre_race_features, trainer_running_record, result_measures
SELECT p.*, t.* EXCLUDE (entry_id, trainer_full_name),
       m.* EXCLUDE (entry_id, race_date, track_code, race_number, horse_name)
FROM pre_race_features p JOIN trainer_running_record t USING (entry_id) JOIN result_measures m USING (entry_id)
