-- uses: running_history
SELECT * REPLACE (
    coalesce(distance_furlongs, -999) AS distance_furlongs, coalesce(race_purse, -999) AS race_purse,
    coalesce(rank_in_odds, -999) AS rank_in_odds, coalesce(dollar_odds, -999) AS dollar_odds,
    coalesce(days_since_last_race, -999) AS days_since_last_race, coalesce(trainer_win_pct, -999) AS trainer_win_pct)
FROM running_history
