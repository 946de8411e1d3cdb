-- uses: snapshot_cast_errors
SELECT row_id,
       CASE WHEN row_id NOT IN (SELECT row_id FROM snapshot_cast_errors WHERE column_name = 'race_date')
           THEN try_cast(race_date[:10] AS DATE) END AS race_date,
       CASE WHEN row_id NOT IN (SELECT row_id FROM snapshot_cast_errors WHERE column_name = 'last_pp_race_date')
           THEN try_cast(last_pp_race_date[:10] AS DATE) END AS last_pp_race_date
FROM snapshot_rows
