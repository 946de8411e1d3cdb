-- The snapshot and card values that do not fit the type that the history gives their column.
WITH cells AS (
    SELECT 'snapshot' AS source, row_id, column_name, raw_value
    FROM (UNPIVOT snapshot_rows ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE raw_value)
    WHERE NOT (raw_value = ' ' AND column_name IN ('pace_call_1', 'pace_call_2'))
    UNION ALL
    SELECT 'cards', card_row_id, column_name, raw_value
    FROM (UNPIVOT race_cards ON COLUMNS(* EXCLUDE (card_row_id, card_id, received_at))
          INTO NAME column_name VALUE raw_value)
), types AS (
    UNPIVOT (SELECT lower(typeof(any_value(COLUMNS(*)))) FROM race_entries)
    ON COLUMNS(*) INTO NAME column_name VALUE expected_type
)
SELECT source, row_id, column_name, expected_type, raw_value
FROM cells JOIN types USING (column_name)
WHERE raw_value <> '' AND NOT coalesce(CASE expected_type
    WHEN 'bigint' THEN regexp_full_match(raw_value, '[+-]?[0-9]+') AND try_cast(raw_value AS BIGINT) IS NOT NULL
    WHEN 'double' THEN regexp_full_match(raw_value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(raw_value AS DOUBLE))
    WHEN 'date' THEN regexp_full_match(raw_value, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
        AND try_cast(raw_value[:10] AS DATE) >= DATE '0001-01-01'
    ELSE true END, false)
