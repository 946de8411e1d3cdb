-- uses: trainer_days
SELECT d.trainer_full_name, d.race_date,
       coalesce(sum(p.starts) FILTER (d.race_date - p.race_date <= 30), 0)::BIGINT AS starts_30,
       coalesce(sum(p.top3) FILTER (d.race_date - p.race_date <= 30) / starts_30, 0) AS top3_rate_30,
       coalesce(sum(p.starts), 0)::BIGINT AS starts_365,
       coalesce(sum(p.top3) / starts_365, 0) AS top3_rate_365
FROM trainer_days d
LEFT JOIN trainer_days p
    ON p.trainer_full_name = d.trainer_full_name AND p.race_date < d.race_date AND p.race_date >= d.race_date - 365
GROUP BY d.trainer_full_name, d.race_date
