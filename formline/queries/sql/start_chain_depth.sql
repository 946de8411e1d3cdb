-- uses: running_history
WITH RECURSIVE chains AS (
    SELECT entry_id, horse_name, 0::BIGINT AS depth, entry_id AS root_entry_id, race_date AS root_race_date,
           last_pp_race_date IS NULL AND last_pp_track_code IS NULL AND last_pp_race_number IS NULL AS reaches_debut
    FROM running_history
    WHERE previous_entry_id IS NULL OR coalesce(days_since_last_race, 0) <= 0
    UNION ALL
    SELECT e.entry_id, e.horse_name, depth + 1, root_entry_id, root_race_date, reaches_debut
    FROM chains c JOIN running_history e ON e.previous_entry_id = c.entry_id AND e.days_since_last_race > 0
)
SELECT * FROM chains
