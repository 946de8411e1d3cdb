SELECT row_id, nullif(COLUMNS([
    'race_date', 'track_code', 'race_number', 'horse_name', 'pace_call_1', 'pace_call_2', 'trainer_first_name',
    'owner_full_name', 'footnotes', 'comment']), '')
FROM snapshot_rows
