-- uses: latest_races
SELECT race_date, track_code, race_number, course_surface, win_time - par_time AS race_speed_vs_par,
       count(*) OVER same_going AS peers, avg(win_time - par_time) OVER same_going AS "variant",
       win_time - "variant" AS adjusted_win_time
FROM latest_races
WHERE win_time > 0 AND par_time > 0
WINDOW same_going AS (PARTITION BY race_date, track_code, course_surface ORDER BY race_number
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
