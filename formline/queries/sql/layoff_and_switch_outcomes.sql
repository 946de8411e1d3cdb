-- uses: running_history
SELECT CASE WHEN e.days_since_last_race > 180 THEN '181+' WHEN e.days_since_last_race > 60 THEN '61-180'
            WHEN e.days_since_last_race > 30 THEN '31-60' WHEN e.days_since_last_race > 14 THEN '15-30'
            ELSE '1-14' END AS rest_band,
       e.course_surface <> p.course_surface AS surface_changed,
       e.trainer_full_name <> p.trainer_full_name AS trainer_changed,
       count(*) AS starts, count(*) FILTER (e.official_final_position IN (1, 2, 3)) / starts AS top3_rate,
       avg(e.speed_rating - p.speed_rating) AS mean_rating_change
FROM running_history e JOIN running_history p ON p.entry_id = e.previous_entry_id AND p.race_date < e.race_date
GROUP BY rest_band, surface_changed, trainer_changed
