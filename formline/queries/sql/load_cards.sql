-- uses: invalid_cells
WITH valid AS (
    SELECT card_row_id, card_id, nullif(COLUMNS(* EXCLUDE (card_row_id, card_id, received_at)), '')
    FROM race_cards
    WHERE card_row_id NOT IN (SELECT row_id FROM invalid_cells WHERE source = 'cards')
)
SELECT * REPLACE (
    try_cast(race_date[:10] AS DATE) AS race_date,
    try_cast(race_number AS BIGINT) AS race_number,
    try_cast(distance AS BIGINT) AS distance,
    try_cast(race_purse AS BIGINT) AS race_purse,
    try_cast(dollar_odds AS DOUBLE) AS dollar_odds,
    try_cast(last_pp_race_date[:10] AS DATE) AS last_pp_race_date,
    try_cast(last_pp_race_number AS BIGINT) AS last_pp_race_number)
FROM valid
