SELECT card_row_id, card_id, nullif(COLUMNS(* EXCLUDE (card_row_id, card_id, received_at)), '') FROM race_cards
