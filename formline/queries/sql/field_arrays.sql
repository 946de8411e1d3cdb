-- uses: running_history
SELECT race_date, track_code, race_number,
       list(COLUMNS('^(horse_name|dollar_odds|rank_in_odds|trainer_win_pct|days_since_last_race)$')
            ORDER BY dollar_odds NULLS FIRST, entry_id) AS "all_\0",
       list(COLUMNS('^last_pp_(race_date|track_code|race_number)$') ORDER BY dollar_odds NULLS FIRST, entry_id)
           AS "all_\0"
FROM running_history
GROUP BY race_date, track_code, race_number
