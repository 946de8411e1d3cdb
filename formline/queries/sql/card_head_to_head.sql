-- uses: card_runners, latest_entries
WITH form AS (
    SELECT DISTINCT c.card_id, c.race_date, c.track_code, c.race_number, horse_name, p.race_date AS met_date,
           p.track_code AS met_track, p.race_number AS met_number, p.official_final_position AS finish
    FROM card_runners c JOIN latest_entries p USING (horse_name)
    WHERE p.race_date < c.race_date AND p.official_final_position IS NOT NULL
)
SELECT card_id, race_date, track_code, race_number, a.horse_name AS horse_a, b.horse_name AS horse_b,
       count(*) AS times_met,
       count(*) FILTER (a.finish < b.finish) AS a_ahead, count(*) FILTER (a.finish > b.finish) AS b_ahead,
       max(met_date) AS last_met
FROM form a JOIN form b USING (card_id, race_date, track_code, race_number, met_date, met_track, met_number)
WHERE a.horse_name < b.horse_name
GROUP BY ALL
