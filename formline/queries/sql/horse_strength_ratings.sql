-- uses: latest_entries
WITH RECURSIVE runs AS (
    SELECT race_date, track_code, race_number, horse_name, point_of_call_final_lengths AS behind
    FROM latest_entries
    WHERE point_of_call_final_lengths >= 0
), ratings AS (
    SELECT 0 AS pass, horse_name, count(*) AS starts, 100::DOUBLE AS rating FROM runs GROUP BY horse_name
    UNION ALL
    SELECT pass + 1, horse_name, starts, (100 + sum(level - behind)) / (starts + 1)
    FROM (SELECT *, avg(rating + behind) OVER (PARTITION BY race_date, track_code, race_number) AS level
          FROM ratings JOIN runs USING (horse_name)
          WHERE pass < 20)
    GROUP BY pass, horse_name, starts
)
SELECT horse_name, starts, rating FROM ratings WHERE pass = 20
