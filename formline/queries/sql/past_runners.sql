-- The rows of `history` with a complete race key, shaped like card runners.
SELECT *, entry_id AS runner_id, 0 AS card_id FROM history WHERE keyed
