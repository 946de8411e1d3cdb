-- uses: named_entries
SELECT trainer_full_name, cutoff, count(*) AS starts, count(*) FILTER (official_final_position IN (1, 2, 3)) AS top3,
       top3 / starts AS trainer_win_pct
FROM (SELECT *, max(race_date) OVER () AS cutoff FROM named_entries)
WHERE keyed AND race_date < cutoff
GROUP BY trainer_full_name, cutoff
