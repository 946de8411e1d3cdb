-- uses: wide_features
SELECT COLUMNS('track_code|race_type|course_surface|track_conditions'),
       coalesce(COLUMNS(lambda c: c NOT SIMILAR TO '.*(track_code|race_type|course_surface|track_conditions)'), -999)
FROM wide_features
