-- uses: running_history
WITH bets AS (
    SELECT *, 1 / (dollar_odds + 1)
        / sum(1 / (dollar_odds + 1)) OVER (PARTITION BY race_date, track_code, race_number) AS chance
    FROM running_history
    WHERE keyed AND dollar_odds > 0
)
SELECT field_size, rank_in_odds, count(*) AS runners,
       count(*) FILTER (official_final_position = 1) / runners AS win_rate,
       count(*) FILTER (official_final_position IN (1, 2, 3)) / runners AS top3_rate, avg(chance) AS mean_market_chance,
       coalesce(sum(dollar_odds + 1) FILTER (official_final_position = 1), 0) / runners AS return_per_bet
FROM bets
GROUP BY field_size, rank_in_odds
