-- uses: latest_entries
WITH calls AS (
    SELECT track_code, course_surface, official_final_position AS finish, unnest(range(1, 6)) AS call_number,
           unnest(list_value(*COLUMNS('^point_of_call_\d_position$'))) AS place,
           unnest(list_value(*COLUMNS('^point_of_call_\d_lengths$'))) AS behind
    FROM latest_entries
)
SELECT track_code, course_surface, call_number,
       CASE WHEN place > 3 THEN 'back' WHEN place > 1 THEN 'close' ELSE 'lead' END AS position_group,
       count(*) AS runners, count(*) FILTER (finish = 1) / runners AS win_rate,
       count(*) FILTER (finish IN (1, 2, 3)) / runners AS top3_rate, avg(behind) AS mean_lengths_behind
FROM calls
WHERE place >= 1
GROUP BY track_code, course_surface, call_number, position_group
