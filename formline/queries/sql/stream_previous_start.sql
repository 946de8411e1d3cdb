-- uses: previous_ids
SELECT l.*, COLUMNS('^(race_date|course_surface|dollar_odds|start_position|official_.*|speed_rating)$') AS "recent_0_\0"
FROM previous_ids l LEFT JOIN race_entries p ON p.entry_id = previous_entry_id
