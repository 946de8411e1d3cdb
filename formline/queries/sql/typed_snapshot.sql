-- uses: snapshot_cast_errors
WITH valid AS (
    SELECT row_id, nullif(COLUMNS(* EXCLUDE (row_id)), '')
    FROM snapshot_rows ANTI JOIN snapshot_cast_errors USING (row_id)
), cleaned AS (
    SELECT * REPLACE (
        race_date[:10] AS race_date, last_pp_race_date[:10] AS last_pp_race_date,
        nullif(trainer_first_name, ' ') AS trainer_first_name, nullif(owner_full_name, ' ') AS owner_full_name)
    FROM valid
)
SELECT row_id,
       try_cast(COLUMNS('race_date$') AS DATE),
       try_cast(COLUMNS('^fraction_|_time$|_lengths$|_odds$') AS DOUBLE),
       try_cast(COLUMNS('race_number$|_purse$|distance$|_rating$|^pace_|_weight$|_age$|_finish$|_position$') AS BIGINT),
       COLUMNS('_(code|name|type|unit|desc|surface|conditions)$'),
       course_id, weather, sealed, footnotes, meds, equip, program_number, comment
FROM cleaned
