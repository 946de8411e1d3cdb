-- uses: chronological_split
SELECT entry_id, race_date, track_code, race_number, horse_name, (official_final_position = 1)::BIGINT AS target_win,
       (official_final_position <= 2)::BIGINT AS target_show, (official_final_position <= 3)::BIGINT AS target_place,
       split
FROM race_entries JOIN chronological_split USING (race_date, track_code, race_number)
