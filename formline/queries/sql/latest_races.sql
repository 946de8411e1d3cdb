-- uses: named_entries
SELECT * FROM named_entries
WHERE keyed
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY race_date, track_code, race_number)
