WITH measured AS (
    SELECT *,
           point_of_call_final_lengths * 0.2::DOUBLE + win_time AS horse_finish_time,
           (sum(speed_rating) OVER race - speed_rating) / nullif(count(*) OVER race - 1, 0) AS field_avg_speed_rating,
           first_value(CASE WHEN official_final_position IS NOT NULL THEN speed_rating END) OVER (
               race ORDER BY official_final_position NULLS LAST, dollar_odds NULLS FIRST, entry_id)
                   AS speed_rating_winner
    FROM race_entries
    WINDOW race AS (PARTITION BY race_date, track_code, race_number)
)
SELECT entry_id, race_date, track_code, race_number, horse_name,
       win_time - nullif(par_time, 0) AS race_speed_vs_par,
       horse_finish_time,
       horse_finish_time - par_time AS horse_speed_vs_par,
       horse_finish_time - win_time AS horse_time_vs_winner,
       field_avg_speed_rating,
       speed_rating - field_avg_speed_rating AS speed_rating_vs_field_avg,
       speed_rating_winner,
       speed_rating - speed_rating_winner AS speed_rating_vs_winner
FROM measured
