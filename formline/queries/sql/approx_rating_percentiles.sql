SELECT entry_id, course_surface, race_type, speed_rating,
       CASE WHEN speed_rating IS NOT NULL THEN cume_dist() OVER (
           PARTITION BY course_surface, race_type, speed_rating IS NULL ORDER BY speed_rating) END AS percentile
FROM race_entries
