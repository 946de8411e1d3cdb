-- uses: load_cards
SELECT card_row_id, entry_id, card_id, race_date, track_code, race_number, horse_name, c.dollar_odds AS card_odds,
       e.dollar_odds AS final_odds, official_final_position, (official_final_position <= 3)::BIGINT AS target
FROM load_cards c
JOIN (SELECT card_row_id, received_at FROM race_cards) USING (card_row_id)
JOIN race_entries e USING (race_date, track_code, race_number, horse_name)
WHERE loaded_at BETWEEN received_at AND received_at + INTERVAL (14 * 24) HOUR
