-- Every runner with a complete race key four times, with the entry that fills each opponent slot, if any.
-- uses: running_history
WITH rivals AS (
    SELECT e.entry_id, o.entry_id AS opponent_id,
           row_number() OVER (PARTITION BY e.entry_id ORDER BY o.rank_in_odds) AS slot
    FROM running_history e JOIN running_history o USING (race_date, track_code, race_number)
    WHERE o.rank_in_odds <= 5 AND o.entry_id <> e.entry_id
)
SELECT entry_id, slot, opponent_id
FROM (SELECT entry_id, unnest([1, 2, 3, 4]) AS slot FROM running_history WHERE keyed) LEFT JOIN rivals
    USING (entry_id, slot)
