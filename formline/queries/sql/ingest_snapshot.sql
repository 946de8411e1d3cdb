-- uses: typed_snapshot
SELECT row_number() OVER (ORDER BY race_date NULLS FIRST, track_code NULLS FIRST, race_number NULLS FIRST,
                                   dollar_odds NULLS FIRST, row_id) AS sort_position,
       COLUMNS(lambda c: c NOT SIMILAR TO '(fraction|pace_call|point_of_call)_.*|jockey_.*_name'),
       list_value(*COLUMNS('^fraction_')) AS fractions,
       list_value(*COLUMNS('^pace_call_')) AS pace_calls,
       list_value(*COLUMNS('^jockey_.*_name$')) AS jockey_names,
       list_value(*COLUMNS('^point_of_call_.*_position$')) AS point_of_call_positions,
       list_value(*COLUMNS('^point_of_call_.*_lengths$')) AS point_of_call_lengths
FROM typed_snapshot
