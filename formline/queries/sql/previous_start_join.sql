-- uses: running_history
WITH starts AS (
    SELECT entry_id AS previous_entry_id, COLUMNS(* EXCLUDE (entry_id)) AS "recent_0_\0"
    FROM (
        SELECT entry_id, race_date, track_code, race_number, horse_name, race_type, distance_furlongs, race_purse,
               field_size, course_surface, track_conditions, rank_in_odds, dollar_odds, days_since_last_race,
               trainer_win_pct, start_position, speed_rating, class_rating, runup_distance, rail_distance, sealed,
               COLUMNS('_vs_|^point_of_call_(1|5|final)_')
        FROM running_history)
)
SELECT entry_id, COLUMNS('^recent_0_') FROM previous_ids LEFT JOIN starts USING (previous_entry_id)
