WITH entries AS (
    SELECT race_date, track_code, race_number, horse_name, entry_id,
           struct_pack(*COLUMNS(* EXCLUDE (entry_id, loaded_at, entry_seq))) AS version
    FROM race_entries
    WHERE race_date IS NOT NULL AND track_code IS NOT NULL AND race_number IS NOT NULL AND horse_name IS NOT NULL
)
SELECT race_date, track_code, race_number, horse_name, count(*) AS copies, count(DISTINCT version) AS versions,
       min(entry_id) AS first_entry_id, max(entry_id) AS last_entry_id
FROM entries
GROUP BY ALL
HAVING count(*) > 1
