-- Every entry with the entry that its pointer finds, if any.
SELECT e.entry_id, max(p.entry_id) AS previous_entry_id
FROM race_entries e
LEFT JOIN race_entries p
    ON p.race_date = e.last_pp_race_date AND p.track_code = e.last_pp_track_code
    AND p.race_number = e.last_pp_race_number AND p.horse_name = e.horse_name
GROUP BY e.entry_id
