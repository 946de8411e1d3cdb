-- uses: named_entries, trainer_days
SELECT e.entry_id, e.trainer_full_name,
       coalesce(sum(d.starts), 0)::BIGINT AS prior_starts, coalesce(sum(d.top3), 0)::BIGINT AS prior_top3,
       coalesce(sum(d.top3) / sum(d.starts), 0) AS trainer_win_pct
FROM named_entries e LEFT JOIN trainer_days d ON d.trainer_full_name = e.trainer_full_name AND d.race_date < e.race_date
GROUP BY e.entry_id, e.trainer_full_name
