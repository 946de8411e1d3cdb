-- uses: named_entries
SELECT entry_id, race_date, track_code, race_number, horse_name,
       distance / 100 AS distance_furlongs,
       count(*) OVER race AS field_size,
       CASE WHEN dollar_odds IS NOT NULL
           THEN row_number() OVER (race ORDER BY dollar_odds NULLS LAST, entry_id) END AS rank_in_odds,
       race_date - last_pp_race_date AS days_since_last_race,
       trainer_full_name
FROM named_entries
WINDOW race AS (PARTITION BY race_date, track_code, race_number)
