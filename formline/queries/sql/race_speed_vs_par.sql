-- uses: result_measures
SELECT entry_id, race_speed_vs_par FROM result_measures
