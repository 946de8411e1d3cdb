-- uses: named_entries
WITH marked AS (
    SELECT race_date, track_code, race_number,
           NOT keyed AS incomplete_key,
           count(*) OVER race = 1 AS single_runner,
           count(*) FILTER (official_final_position = 1) OVER race = 0 AS no_winner,
           official_final_position = 1 AND count(*) FILTER (official_final_position = 1) OVER race > 1
               AS several_winners,
           official_final_position IS NULL AS missing_finish,
           dollar_odds IS NULL AS missing_odds,
           count(horse_name) OVER (PARTITION BY race_date, track_code, race_number, horse_name) > 1 AS repeated_horse,
           count(DISTINCT struct_pack(race_type, distance, race_purse, course_surface, track_conditions, win_time,
               par_time))
               OVER race > 1 AS conflicting_fields
    FROM named_entries
    WINDOW race AS (PARTITION BY race_date, track_code, race_number)
)
SELECT race_date, track_code, race_number, problem, count(*) AS affected_rows
FROM (UNPIVOT marked ON COLUMNS(* EXCLUDE (race_date, track_code, race_number)) INTO NAME problem VALUE affected)
WHERE affected
GROUP BY ALL
