-- uses: running_history, trainer_prior_days_rate
SELECT h.* REPLACE (p.trainer_win_pct AS trainer_win_pct)
FROM running_history h JOIN trainer_prior_days_rate p USING (entry_id)
