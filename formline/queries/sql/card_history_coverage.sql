-- uses: card_runners, latest_entries
SELECT c.card_id, c.race_date, c.track_code, c.race_number, count(*) AS runners,
       count(*) FILTER (c.dollar_odds IS NULL) AS unpriced,
       count(*) FILTER (c.last_pp_race_date IS NULL AND c.last_pp_track_code IS NULL AND c.last_pp_race_number IS NULL)
           AS debuts,
       count(p.entry_id) AS previous_found, runners - debuts - previous_found AS previous_missing,
       count(*) FILTER (prior_starts > 0) AS trainers_known
FROM card_runners c JOIN card_trainer_rates USING (card_row_id)
LEFT JOIN latest_entries p
    ON p.race_date = c.last_pp_race_date AND p.track_code = c.last_pp_track_code
    AND p.race_number = c.last_pp_race_number AND p.horse_name = c.horse_name
GROUP BY c.card_id, c.race_date, c.track_code, c.race_number
