SELECT model_name, list_max(list_filter(range(10), lambda k: probability >= k / 10)) AS bin, count(*) AS samples,
       avg(probability) AS mean_probability, avg(target) AS observed_rate, avg((probability - target) ** 2) AS brier
FROM scored_entries
WHERE target IN (0, 1) AND probability BETWEEN 0 AND 1
GROUP BY model_name, bin
