-- uses: previous_ids
WITH judged AS (
    SELECT e.track_code, date_trunc('month', e.race_date)::DATE AS race_month, CASE
        WHEN e.last_pp_race_date IS NULL AND e.last_pp_track_code IS NULL AND e.last_pp_race_number IS NULL THEN 'debut'
        WHEN e.last_pp_race_date IS NULL OR e.last_pp_track_code IS NULL OR e.last_pp_race_number IS NULL
            OR e.horse_name IS NULL THEN 'incomplete'
        WHEN e.last_pp_race_number = -999 THEN 'sentinel'
        WHEN NOT EXISTS (
            FROM race_entries r
            WHERE r.race_date = e.last_pp_race_date AND r.track_code = e.last_pp_track_code
                AND r.race_number = e.last_pp_race_number) THEN 'race_missing'
        WHEN p.entry_id IS NULL THEN 'horse_missing'
        WHEN e.last_pp_race_date >= e.race_date THEN 'not_earlier'
        WHEN e.last_pp_race_finish <> p.official_final_position THEN 'finish_differs'
        ELSE 'resolved' END AS status
    FROM race_entries e JOIN previous_ids USING (entry_id) LEFT JOIN race_entries p ON p.entry_id = previous_entry_id
)
SELECT track_code, race_month, status, count(*) AS entries FROM judged GROUP BY ALL
