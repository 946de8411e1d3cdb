WITH runners AS (
    SELECT *, trim(regexp_replace(lower(strip_accents(horse_name)), ' +', ' ', 'g'), ' ') AS horse,
           coalesce(last_pp_race_date::VARCHAR, last_pp_track_code, last_pp_race_number::VARCHAR) IS NULL AS debut
    FROM race_entries
), earlier AS (
    SELECT r.entry_id, s.entry_id AS previous_entry_id, s.race_date AS previous_race_date,
           s.track_code AS previous_track_code, s.race_number AS previous_race_number,
           s.horse_name AS previous_horse_name, r.race_date - s.race_date AS days_since_last_race,
           CASE WHEN s.race_date = r.last_pp_race_date AND s.track_code = r.last_pp_track_code
                     AND s.race_number = r.last_pp_race_number AND s.horse_name = r.horse_name THEN 1
                WHEN (s.race_date = r.last_pp_race_date AND s.track_code = r.last_pp_track_code
                      AND s.race_number = r.last_pp_race_number) IS NOT FALSE THEN 2
                WHEN r.last_pp_race_date >= r.race_date THEN 3 END AS fit
    FROM runners r JOIN runners s ON s.horse = r.horse AND s.race_date < r.race_date
    WHERE NOT r.debut AND s.track_code IS NOT NULL AND s.race_number IS NOT NULL
), links AS (
    FROM earlier
    WHERE fit IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY entry_id
        ORDER BY fit, previous_race_date DESC, previous_track_code DESC, previous_race_number DESC, previous_entry_id DESC)
)
SELECT entry_id, if(debut, 'debut', coalesce(['exact', 'repaired', 'redirected'][fit], 'unresolved')) AS status,
       links.* EXCLUDE (entry_id, fit)
FROM runners LEFT JOIN links USING (entry_id)
