WITH picks AS (
    SELECT *
    FROM scored_entries
    WHERE target_type = 'win' AND race_date IS NOT NULL AND track_code IS NOT NULL AND race_number IS NOT NULL
        AND probability BETWEEN 0 AND 1 AND dollar_odds > 0
    QUALIFY row_number() OVER (PARTITION BY model_name, race_date, track_code, race_number
                               ORDER BY probability DESC, dollar_odds, horse_name NULLS LAST, target NULLS LAST) = 1
), months AS (
    SELECT model_name, date_trunc('month', race_date)::DATE AS race_month, count(*) AS bets,
           count(*) FILTER (target = 1) AS wins, coalesce(sum(dollar_odds + 1) FILTER (target = 1), 0) AS returned
    FROM picks
    GROUP BY ALL
)
SELECT *, returned / bets AS return_per_bet, sum(returned) OVER so_far / sum(bets) OVER so_far AS running_return_per_bet
FROM months
WINDOW so_far AS (PARTITION BY model_name ORDER BY race_month)
