-- uses: latest_entries
SELECT COLUMNS('^(race_date|track_code|race_number)$') AS "last_pp_\0", horse_name,
       COLUMNS('^(dollar_odds|official_final_position|speed_rating)$') AS "recent_0_\0"
FROM latest_entries
