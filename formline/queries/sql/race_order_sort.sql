SELECT race_date, track_code, race_number, dollar_odds, entry_id, horse_name FROM race_entries ORDER BY ALL NULLS FIRST
