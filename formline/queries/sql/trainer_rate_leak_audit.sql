-- uses: trainer_running_record, trainer_prior_days_rate
SELECT CASE WHEN prior_starts >= 100 THEN '100+' WHEN prior_starts >= 10 THEN '10-99'
            WHEN prior_starts >= 1 THEN '1-9' ELSE '0' END AS experience,
       (official_final_position <= 3)::BIGINT AS target, count(*) AS entries,
       avg(r.trainer_win_pct) AS mean_running_rate, avg(p.trainer_win_pct) AS mean_prior_rate,
       count(*) FILTER (r.trainer_win_pct < p.trainer_win_pct - 1e-12) AS rows_lower,
       count(*) FILTER (r.trainer_win_pct > p.trainer_win_pct + 1e-12) AS rows_higher
FROM named_entries e JOIN trainer_running_record r USING (entry_id) JOIN trainer_prior_days_rate p USING (entry_id)
WHERE keyed AND e.trainer_full_name IS NOT NULL AND official_final_position IS NOT NULL
GROUP BY experience, target
