SELECT column_name,
       count(*) AS total_rows,
       count(*) FILTER (coalesce(cell, '') = '') AS "nulls",
       count(*) FILTER (cell = ' ') AS single_spaces,
       count(*) FILTER (coalesce(cell, '') = '' OR cell = ' '
           AND column_name IN ('pace_call_1', 'pace_call_2', 'trainer_first_name', 'owner_full_name')
       ) AS nulls_after_cleanup
FROM snapshot_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
GROUP BY column_name
