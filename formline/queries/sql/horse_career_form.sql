-- uses: latest_entries
SELECT e.entry_id, e.race_date, e.track_code, e.race_number, e.horse_name, count(p.entry_id) AS prior_starts,
       count(*) FILTER (p.official_final_position = 1) AS prior_wins,
       count(*) FILTER (p.official_final_position IN (1, 2, 3)) AS prior_top3, max(p.speed_rating) AS best_rating,
       list_avg(list(p.speed_rating ORDER BY p.race_date DESC, p.track_code DESC, p.race_number DESC)[:3])
           AS last3_rating
FROM latest_entries e LEFT JOIN latest_entries p ON p.horse_name = e.horse_name AND p.race_date < e.race_date
GROUP BY ALL
