-- uses: opponent_slots
WITH slots AS (
    SELECT s.entry_id, slot, horse_name, dollar_odds, rank_in_odds, trainer_win_pct, days_since_last_race,
           last_pp_race_date, last_pp_track_code, last_pp_race_number
    FROM opponent_slots s LEFT JOIN running_history o ON o.entry_id = opponent_id
), widened AS (
    SELECT entry_id,
           any_value(COLUMNS(* EXCLUDE (entry_id, slot))) FILTER (slot = 1) AS "opp_1_\0",
           any_value(COLUMNS(* EXCLUDE (entry_id, slot))) FILTER (slot = 2) AS "opp_2_\0",
           any_value(COLUMNS(* EXCLUDE (entry_id, slot))) FILTER (slot = 3) AS "opp_3_\0",
           any_value(COLUMNS(* EXCLUDE (entry_id, slot))) FILTER (slot = 4) AS "opp_4_\0"
    FROM slots
    GROUP BY entry_id
)
SELECT race_date, track_code, race_number, horse_name, widened.* FROM race_entries JOIN widened USING (entry_id)
