-- uses: named_entries, enriched_history
WITH first_stored AS (
    SELECT entry_id,
           count(*) OVER race AS field_size,
           CASE WHEN dollar_odds IS NOT NULL
               THEN row_number() OVER (race ORDER BY dollar_odds NULLS LAST, entry_id) END AS rank_in_odds,
           CASE WHEN official_final_position IS NOT NULL
               THEN greatest(count(*) FILTER (official_final_position IN (1, 2, 3)) OVER career - 1, 0) END
                   AS trainer_wins,
           row_number() OVER career - 1 AS trainer_entries,
           (sum(speed_rating) OVER race - speed_rating) / nullif(count(*) OVER race - 1, 0) AS field_avg_speed_rating,
           first_value(CASE WHEN official_final_position IS NOT NULL THEN speed_rating END) OVER (
               race ORDER BY official_final_position NULLS LAST, dollar_odds NULLS FIRST, entry_id)
                   AS speed_rating_winner
    FROM named_entries
    WHERE epoch(loaded_at) < epoch(DATE '2024-05-01')
    WINDOW race AS (PARTITION BY race_date, track_code, race_number),
           career AS (PARTITION BY trainer_full_name ORDER BY
               race_date NULLS FIRST, track_code NULLS FIRST, race_number NULLS FIRST, dollar_odds NULLS FIRST,
               entry_id)
), unchanged AS (
    SELECT entry_id, field_size, rank_in_odds, trainer_wins, trainer_entries, field_avg_speed_rating,
           speed_rating_winner
    FROM enriched_history
    INTERSECT
    SELECT * FROM first_stored
)
SELECT entry_id,
       CASE WHEN entry_id IN (SELECT entry_id FROM unchanged) THEN 'unchanged'
            WHEN entry_id IN (SELECT entry_id FROM first_stored) THEN 'updated'
            ELSE 'inserted' END AS action,
       field_size, rank_in_odds, trainer_wins, trainer_entries, trainer_win_pct, field_avg_speed_rating,
       speed_rating_winner
FROM enriched_history
