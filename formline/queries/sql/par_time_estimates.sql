-- uses: latest_races
SELECT race_date, track_code, race_number, count(*) FILTER (win_time > 0) OVER comparable AS timed_races,
       median(win_time) FILTER (win_time > 0) OVER comparable AS median_win_time,
       coalesce(nullif(par_time, 0), median_win_time) AS par_used,
       CASE WHEN par_time <> 0 THEN 'chart' WHEN par_used IS NULL THEN 'none' ELSE 'estimated' END AS par_source
FROM latest_races
WINDOW comparable AS (PARTITION BY track_code, course_surface, distance, distance_unit)
