-- The Mann-Whitney statistic, from mid-ranks.
WITH ranked AS (
    SELECT model_name, target,
           (rank() OVER by_model + count(*) OVER by_model) / 2 AS model_rank,
           (rank() OVER by_market + count(*) OVER by_market) / 2 AS market_rank
    FROM scored_entries
    WHERE target IN (0, 1) AND probability BETWEEN 0 AND 1 AND dollar_odds IS NOT NULL
    WINDOW by_model AS (PARTITION BY model_name ORDER BY probability),
           by_market AS (PARTITION BY model_name ORDER BY dollar_odds DESC)
)
SELECT model_name, count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
       (avg(model_rank) FILTER (target = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS model_auc,
       (avg(market_rank) FILTER (target = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS market_auc
FROM ranked
GROUP BY model_name
