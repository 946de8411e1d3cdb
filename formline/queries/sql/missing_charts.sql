SELECT e.last_pp_race_date AS race_date, e.last_pp_track_code AS track_code, count(*) AS pointing_rows,
       count(DISTINCT e.horse_name) AS horses, count(DISTINCT e.last_pp_race_number) AS races,
       coalesce(e.last_pp_race_date < (SELECT min(r.race_date) FROM race_entries r), true) AS before_history
FROM race_entries e
ANTI JOIN race_entries m ON m.race_date = e.last_pp_race_date AND m.track_code = e.last_pp_track_code
WHERE e.last_pp_race_date IS NOT NULL AND e.last_pp_track_code IS NOT NULL AND e.horse_name IS NOT NULL
    AND e.last_pp_race_number <> -999
GROUP BY e.last_pp_race_date, e.last_pp_track_code
