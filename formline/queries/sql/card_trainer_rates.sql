-- uses: load_cards, trainer_days
SELECT c.card_row_id, c.card_id, c.race_date, c.trainer_full_name, coalesce(sum(d.starts), 0)::BIGINT AS prior_starts,
       coalesce(sum(d.top3) / sum(d.starts), 0) AS trainer_win_pct
FROM (SELECT *, trainer_first_name || ' ' || trainer_last_name AS trainer_full_name FROM load_cards) c
LEFT JOIN trainer_days d ON d.trainer_full_name = c.trainer_full_name AND d.race_date < c.race_date
GROUP BY ALL
