SELECT entry_id, (official_final_position <= 3)::BIGINT AS target FROM race_entries
