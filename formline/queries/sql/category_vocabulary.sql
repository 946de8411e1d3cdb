-- uses: training_cells
SELECT feature, category, count(*) FILTER (split = 'train') AS train_rows,
       count(*) FILTER (split <> 'train') AS holdout_rows,
       train_rows > 0 AS seen_in_train,
       CASE WHEN seen_in_train THEN row_number() OVER (PARTITION BY feature, seen_in_train ORDER BY category) ELSE 0
           END AS code
FROM training_cells
WHERE category IS NOT NULL
GROUP BY feature, category
