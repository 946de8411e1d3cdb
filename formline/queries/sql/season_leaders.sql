-- uses: latest_entries
WITH people AS (
    SELECT year(race_date) AS season, track_code, official_final_position AS finish,
           unnest(['trainer', 'jockey', 'owner']) AS role,
           unnest([trainer_full_name, jockey_full_name, owner_full_name]) AS name
    FROM latest_entries
), records AS (
    SELECT role, season, track_code, name, count(*) AS starts, count(*) FILTER (finish = 1) AS wins,
           count(*) FILTER (finish IN (1, 2, 3)) AS top3
    FROM people
    WHERE name IS NOT NULL
    GROUP BY ALL
)
SELECT *, top3 / starts AS top3_rate,
       row_number() OVER (PARTITION BY role, season, track_code ORDER BY wins DESC, top3 DESC, starts, name) AS standing
FROM records
QUALIFY standing <= 10
