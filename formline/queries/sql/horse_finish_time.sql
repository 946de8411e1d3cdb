-- uses: result_measures
SELECT entry_id, horse_finish_time FROM result_measures
