WITH scored AS (
    SELECT model_name, target, greatest(CASE target WHEN 1 THEN probability ELSE 1 - probability END, 1e-15) AS p,
           count(*) OVER (PARTITION BY model_name, target) / count(*) OVER (PARTITION BY model_name) AS frequency
    FROM scored_entries
    WHERE target IN (0, 1) AND probability BETWEEN 0 AND 1
), settings AS (
    SELECT model_name, least(greatest(avg(1 - target), 0.1), 0.9) AS alpha, max(frequency) / min(frequency) AS ratio,
           CASE WHEN ratio <= 2 THEN 1 WHEN ratio <= 5 THEN 2 WHEN ratio <= 10 THEN 3 ELSE 4 END::DOUBLE AS gamma
    FROM scored
    GROUP BY model_name
)
SELECT model_name, count(*) AS samples, alpha, gamma,
       sum(-CASE target WHEN 1 THEN alpha ELSE 1 - alpha END * pow(1 - p, gamma) * ln(p)) AS loss_sum,
       loss_sum / samples AS loss_mean
FROM scored JOIN settings USING (model_name)
GROUP BY model_name, alpha, gamma
