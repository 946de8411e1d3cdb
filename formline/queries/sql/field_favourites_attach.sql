-- uses: running_history
SELECT entry_id, race_date, track_code, race_number, horse_name, coalesce(COLUMNS('^favourite_.*'), [])
FROM running_history
LEFT JOIN (
    SELECT race_date, track_code, race_number,
           list(COLUMNS([
               'horse_name', 'dollar_odds', 'rank_in_odds', 'trainer_win_pct', 'days_since_last_race',
               'last_pp_race_date', 'last_pp_track_code', 'last_pp_race_number'])
               ORDER BY rank_in_odds) AS "favourite_\0"
    FROM running_history
    WHERE rank_in_odds <= 5
    GROUP BY race_date, track_code, race_number) USING (race_date, track_code, race_number)
WHERE race_date IS NOT NULL AND track_code IS NOT NULL AND race_number IS NOT NULL
