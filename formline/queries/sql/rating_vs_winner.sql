-- uses: result_measures
SELECT entry_id, speed_rating_winner, speed_rating_vs_winner FROM result_measures
