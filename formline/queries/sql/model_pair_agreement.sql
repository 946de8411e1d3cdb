WITH latest AS (
    SELECT *, target = target_prediction AS correct
    FROM scored_entries
    WHERE target IN (0, 1) AND target_prediction IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY model_name, target_type, race_date, track_code, race_number, horse_name
                               ORDER BY scored_at DESC, target_prediction DESC, target DESC) = 1
), pairs AS (
    SELECT target_type, a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared,
           count(*) FILTER (a.correct AND NOT b.correct) AS only_a_right,
           count(*) FILTER (b.correct AND NOT a.correct) AS only_b_right,
           avg((a.target_prediction = b.target_prediction)::INT) AS agreement,
           avg(a.target_prediction) * avg(b.target_prediction)
               + avg(1 - a.target_prediction) * avg(1 - b.target_prediction) AS chance
    FROM latest a JOIN latest b USING (target_type, race_date, track_code, race_number, horse_name)
    WHERE a.model_name < b.model_name
    GROUP BY ALL
)
SELECT * EXCLUDE (chance), (agreement - chance) / nullif(1 - chance, 0) AS kappa FROM pairs
