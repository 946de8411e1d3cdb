-- uses: opponent_slots
WITH starts AS (
    SELECT entry_id AS previous_entry_id, COLUMNS(* EXCLUDE (entry_id)) AS "recent_0_\0"
    FROM (
        SELECT entry_id, course_surface, distance_furlongs, dollar_odds, trainer_win_pct, race_speed_vs_par,
               horse_speed_vs_par, speed_rating, speed_rating_vs_field_avg, speed_rating_vs_winner, start_position,
               official_final_position, class_rating
        FROM running_history)
), slots AS (
    SELECT s.entry_id, slot, o.horse_name, starts.* EXCLUDE (previous_entry_id)
    FROM opponent_slots s LEFT JOIN running_history o ON o.entry_id = opponent_id LEFT JOIN starts
        USING (previous_entry_id)
)
SELECT entry_id,
       any_value(COLUMNS(* EXCLUDE (entry_id, slot))) FILTER (slot = 1) AS "opp_1_\0",
       any_value(COLUMNS(* EXCLUDE (entry_id, slot))) FILTER (slot = 2) AS "opp_2_\0",
       any_value(COLUMNS(* EXCLUDE (entry_id, slot))) FILTER (slot = 3) AS "opp_3_\0",
       any_value(COLUMNS(* EXCLUDE (entry_id, slot))) FILTER (slot = 4) AS "opp_4_\0"
FROM slots
GROUP BY entry_id
