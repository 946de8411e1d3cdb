-- uses: point_in_time_card_features
SELECT f.* EXCLUDE (target)
FROM point_in_time_card_features f JOIN (SELECT card_row_id, received_at FROM race_cards) USING (card_row_id)
QUALIFY card_id = first_value(card_id) OVER (
    PARTITION BY race_date, track_code, race_number ORDER BY received_at DESC, card_id DESC)
