-- uses: opponent_slots
WITH lag_ids AS (
    SELECT a.entry_id, unnest([0, 1, 2]) AS lag,
           unnest([a.previous_entry_id, b.previous_entry_id, c.previous_entry_id]) AS start_id
    FROM previous_ids a
    LEFT JOIN previous_ids b ON b.entry_id = a.previous_entry_id
    LEFT JOIN previous_ids c ON c.entry_id = b.previous_entry_id
), lags AS (
    SELECT l.entry_id, lag, h.* EXCLUDE (entry_id) FROM lag_ids l LEFT JOIN running_history h ON h.entry_id = start_id
), own AS (
    SELECT entry_id,
           list(COLUMNS(
                '^(track_code|race_type|distance_furlongs|race_purse|field_size|course_surface|track_conditions)$')
                ORDER BY lag) AS "recent_\0",
           list(COLUMNS('^(rank_in_odds|dollar_odds|days_since_last_race|trainer_win_pct|speed_rating|.*_vs_.*)$')
                ORDER BY lag) AS "recent_\0",
           flatten(list([start_position, point_of_call_1_position, point_of_call_5_position,
               point_of_call_final_position]
                        ORDER BY lag)) AS recent_positions,
           flatten(list([point_of_call_1_lengths, point_of_call_5_lengths, point_of_call_final_lengths]
                        ORDER BY lag)) AS recent_lengths
    FROM lags
    GROUP BY entry_id
), opponents AS (
    SELECT s.entry_id,
           list(COLUMNS('^(rank_in_odds|dollar_odds|days_since_last_race|trainer_win_pct)$') ORDER BY slot) AS "opp_\0"
    FROM opponent_slots s LEFT JOIN running_history o ON o.entry_id = opponent_id
    GROUP BY s.entry_id
), opponent_lags AS (
    SELECT s.entry_id,
           list(COLUMNS('^(course_surface|distance_furlongs|dollar_odds|trainer_win_pct|start_position|official_.*)$')
                ORDER BY slot, s.lag) AS "opp_recent_\0",
           list(COLUMNS('^(.*_speed_vs_par|speed_rating|speed_rating_vs_.*)$') ORDER BY slot, s.lag) AS "opp_recent_\0"
    FROM (SELECT *, unnest([0, 1, 2]) AS lag FROM opponent_slots) s
    LEFT JOIN lags l ON l.entry_id = opponent_id AND l.lag = s.lag
    GROUP BY s.entry_id
)
SELECT entry_id, race_date, track_code, race_number, horse_name, race_type, distance_furlongs, race_purse, field_size,
       course_surface, track_conditions, rank_in_odds, dollar_odds, days_since_last_race, trainer_win_pct,
       COLUMNS('^(recent|opp)_')
FROM running_history JOIN own USING (entry_id) JOIN opponents USING (entry_id) JOIN opponent_lags USING (entry_id)
