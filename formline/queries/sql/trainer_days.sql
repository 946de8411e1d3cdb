-- uses: named_entries
SELECT trainer_full_name, race_date, count(*) AS starts, count(*) FILTER (official_final_position IN (1, 2, 3)) AS top3
FROM named_entries
WHERE keyed AND trainer_full_name IS NOT NULL
GROUP BY ALL
