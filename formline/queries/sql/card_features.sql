-- uses: filled_history as history, card_inputs
SELECT * FROM card_inputs
