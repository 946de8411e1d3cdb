-- uses: training_cells
SELECT split, feature, role, count(*) AS total_rows, sum(flag)::BIGINT AS nulls_before, avg(flag) AS null_share,
       count(*) FILTER (flag = 1 AND role = 'categorical') AS nulls_after
FROM training_cells
GROUP BY split, feature, role
