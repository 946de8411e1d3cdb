-- uses: trainer_days
SELECT trainer_full_name, sum(d.starts)::BIGINT AS starts, sum(d.top3)::BIGINT AS top3,
       sum(d.top3) / sum(d.starts) AS trainer_win_pct, max(race_date) AS last_race_date
FROM trainer_days d
GROUP BY trainer_full_name
