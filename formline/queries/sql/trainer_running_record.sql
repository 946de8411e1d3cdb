-- uses: named_entries
WITH counted AS (
    SELECT entry_id, trainer_full_name,
           CASE WHEN official_final_position IS NOT NULL
               THEN greatest(count(*) FILTER (official_final_position IN (1, 2, 3)) OVER career - 1, 0) END
                   AS trainer_wins,
           row_number() OVER career - 1 AS trainer_entries
    FROM named_entries
    WINDOW career AS (PARTITION BY trainer_full_name ORDER BY
        race_date NULLS FIRST, track_code NULLS FIRST, race_number NULLS FIRST, dollar_odds NULLS FIRST, entry_id)
)
SELECT *, CASE WHEN trainer_entries = 0 THEN 0 ELSE trainer_wins / trainer_entries END AS trainer_win_pct FROM counted
