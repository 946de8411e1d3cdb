SELECT model_name, target, target_prediction, unnest(['all', 'track', 'month', 'odds']) AS dimension,
       unnest(['all', track_code, strftime(race_date, '%Y-%m'),
               CASE WHEN dollar_odds >= 10 THEN 'long' WHEN dollar_odds >= 3 THEN 'middle'
                    WHEN dollar_odds < 3 THEN 'short' END]) AS segment
FROM scored_entries
