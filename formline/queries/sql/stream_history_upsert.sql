SELECT count(*) OVER runner AS times_seen,
       COLUMNS(lambda c: c NOT SIMILAR TO '(fraction|pace_call|point_of_call)_.*|jockey_.*_name|loaded_at|entry_seq'),
       list_value(*COLUMNS('^fraction_')) AS fractions,
       list_value(*COLUMNS('^pace_call_')) AS pace_calls,
       list_value(*COLUMNS('^jockey_.*_name$')) AS jockey_names,
       list_value(*COLUMNS('^point_of_call_.*_position$')) AS point_of_call_positions,
       list_value(*COLUMNS('^point_of_call_.*_lengths$')) AS point_of_call_lengths
FROM race_entries
WHERE race_date IS NOT NULL AND track_code IS NOT NULL AND race_number IS NOT NULL AND horse_name IS NOT NULL
WINDOW runner AS (PARTITION BY race_date, track_code, race_number, horse_name)
QUALIFY row_number() OVER (runner ORDER BY loaded_at DESC, entry_id DESC) = 1
