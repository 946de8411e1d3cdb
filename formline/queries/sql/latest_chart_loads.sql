SELECT COLUMNS(lambda c: c NOT SIMILAR TO '(fraction|pace_call|point_of_call)_.*|jockey_.*_name|loaded_at'),
       list_value(*COLUMNS('^fraction_')) AS fractions,
       list_value(*COLUMNS('^pace_call_')) AS pace_calls,
       list_value(*COLUMNS('^jockey_.*_name$')) AS jockey_names,
       list_value(*COLUMNS('^point_of_call_.*_position$')) AS point_of_call_positions,
       list_value(*COLUMNS('^point_of_call_.*_lengths$')) AS point_of_call_lengths
FROM race_entries
QUALIFY race_date IS NULL OR track_code IS NULL OR loaded_at = max(loaded_at) OVER (PARTITION BY race_date, track_code)
