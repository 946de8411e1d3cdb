-- The card rows with a complete race key, with what is known before the start.
-- uses: card_trainer_rates
SELECT c.*, card_row_id AS runner_id, r.trainer_win_pct, distance / 100 AS distance_furlongs,
       c.race_date - last_pp_race_date AS days_since_last_race, count(*) OVER field AS field_size,
       CASE WHEN dollar_odds IS NOT NULL
           THEN row_number() OVER (field ORDER BY dollar_odds NULLS LAST, card_row_id) END AS rank_in_odds
FROM load_cards c JOIN card_trainer_rates r USING (card_row_id)
WHERE c.race_date IS NOT NULL AND track_code IS NOT NULL AND race_number IS NOT NULL
WINDOW field AS (PARTITION BY c.card_id, c.race_date, track_code, race_number)
