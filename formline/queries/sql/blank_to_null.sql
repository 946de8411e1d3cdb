SELECT row_id, nullif(COLUMNS(['pace_call_1', 'pace_call_2', 'trainer_first_name', 'owner_full_name']), ' ')
FROM snapshot_rows
