-- uses: named_entries
SELECT entry_id, trainer_full_name, jockey_first_name || ' ' || jockey_last_name AS jockey_full_name FROM named_entries
