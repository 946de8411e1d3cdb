-- uses: result_measures
SELECT entry_id, field_avg_speed_rating, speed_rating_vs_field_avg FROM result_measures
