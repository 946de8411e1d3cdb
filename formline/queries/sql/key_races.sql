-- uses: latest_entries
SELECT e.race_date, e.track_code, e.race_number, count(DISTINCT e.entry_id) AS runners,
       count(n.entry_id) AS next_starts,
       count(*) FILTER (n.official_final_position = 1) AS next_wins,
       count(*) FILTER (n.official_final_position IN (1, 2, 3)) AS next_top3,
       avg(n.speed_rating - e.speed_rating) AS mean_rating_change
FROM latest_entries e
LEFT JOIN latest_entries n
    ON n.last_pp_race_date = e.race_date AND n.last_pp_track_code = e.track_code
    AND n.last_pp_race_number = e.race_number AND n.horse_name = e.horse_name AND n.race_date > e.race_date
GROUP BY ALL
