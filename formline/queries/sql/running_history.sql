-- Every entry with all its own and derived columns, and the entry that its pointer finds.
-- uses: named_entries, enriched_history, previous_ids
SELECT e.* EXCLUDE (footnotes, comment), previous_entry_id,
       h.* EXCLUDE (entry_id, race_date, track_code, race_number, horse_name, trainer_full_name)
FROM named_entries e JOIN enriched_history h USING (entry_id) JOIN previous_ids USING (entry_id)
