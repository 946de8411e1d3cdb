-- uses: card_trainer_rates
SELECT card_row_id, trainer_full_name, trainer_win_pct FROM card_trainer_rates
