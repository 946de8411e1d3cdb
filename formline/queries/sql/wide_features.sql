-- The 95 features of `runners`, with previous starts from `history`.
WITH starts AS (
    SELECT COLUMNS(*) AS "recent_0_\0"
    FROM (
        SELECT race_date, track_code, race_number, horse_name, race_type, distance_furlongs, race_purse, field_size,
               course_surface, track_conditions, rank_in_odds, dollar_odds, days_since_last_race, trainer_win_pct,
               start_position, speed_rating, official_final_position, COLUMNS('_vs_|^point_of_call_(1|5|final)_')
        FROM history
        QUALIFY entry_id = max(entry_id) OVER (PARTITION BY race_date, track_code, race_number, horse_name))
), linked AS (
    SELECT r.*, s.* EXCLUDE (recent_0_race_date, recent_0_race_number, recent_0_horse_name)
    FROM runners r LEFT JOIN starts s
        ON recent_0_race_date = last_pp_race_date AND recent_0_track_code = last_pp_track_code
        AND recent_0_race_number = last_pp_race_number AND recent_0_horse_name = horse_name
), slots AS (
    SELECT r.runner_id, row_number() OVER (PARTITION BY r.runner_id ORDER BY o.rank_in_odds) AS slot,
           o.rank_in_odds, o.dollar_odds, o.days_since_last_race, o.trainer_win_pct,
           COLUMNS('^recent_0_(course_surface|distance|dollar_odds|trainer|.*speed|start_position|official)')
    FROM runners r JOIN linked o USING (card_id, race_date, track_code, race_number)
    WHERE o.rank_in_odds <= 5 AND o.runner_id <> r.runner_id
), opponents AS (
    SELECT runner_id,
           any_value(COLUMNS(* EXCLUDE (runner_id, slot))) FILTER (slot = 1) AS "opp_1_\0",
           any_value(COLUMNS(* EXCLUDE (runner_id, slot))) FILTER (slot = 2) AS "opp_2_\0",
           any_value(COLUMNS(* EXCLUDE (runner_id, slot))) FILTER (slot = 3) AS "opp_3_\0",
           any_value(COLUMNS(* EXCLUDE (runner_id, slot))) FILTER (slot = 4) AS "opp_4_\0"
    FROM slots
    GROUP BY runner_id
)
SELECT runner_id, track_code, race_type, distance_furlongs, race_purse, field_size, course_surface, track_conditions,
       rank_in_odds, dollar_odds, days_since_last_race, trainer_win_pct,
       COLUMNS(lambda c: c SIMILAR TO '(recent|opp)_.*' AND c <> 'recent_0_official_final_position')
FROM linked LEFT JOIN opponents USING (runner_id)
