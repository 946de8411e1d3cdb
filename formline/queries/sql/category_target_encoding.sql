-- uses: leak_free_cells, chronological_split
WITH cells AS (
    SELECT c.*, CASE WHEN c.split = 'train' THEN race_ordinal % 5 END AS fold
    FROM leak_free_cells c JOIN chronological_split USING (race_date, track_code, race_number)
    WHERE role = 'categorical'
), encodings AS (
    SELECT v.feature, v.category, v.fold, coalesce(avg(e.target), 0.5) AS prior,
           count(e.target) FILTER (e.category IS NOT DISTINCT FROM v.category) AS n,
           coalesce(sum(e.target) FILTER (e.category IS NOT DISTINCT FROM v.category), 0) AS hits
    FROM (SELECT DISTINCT feature, category, fold FROM cells) v
    LEFT JOIN (FROM cells WHERE split = 'train') e ON e.feature = v.feature AND e.fold IS DISTINCT FROM v.fold
    GROUP BY v.feature, v.category, v.fold
)
SELECT runner_id AS entry_id, split, target, c.fold, any_value(prior) AS prior, list(n ORDER BY c.feature) AS counts,
       list((hits + 20 * prior) / (n + 20) ORDER BY c.feature) AS rates
FROM cells c
JOIN encodings e
    ON e.feature = c.feature AND e.category IS NOT DISTINCT FROM c.category AND e.fold IS NOT DISTINCT FROM c.fold
GROUP BY runner_id, split, target, c.fold
