-- uses: load_cards
SELECT entry_id, race_date, track_code, race_number, horse_name
FROM race_entries
WHERE race_date < (SELECT arg_min(race_date, card_row_id) FROM load_cards)
