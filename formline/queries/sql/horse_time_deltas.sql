-- uses: result_measures
SELECT entry_id, horse_speed_vs_par, horse_time_vs_winner FROM result_measures
