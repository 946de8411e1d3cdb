-- uses: trainer_running_record
SELECT entry_id, trainer_win_pct FROM trainer_running_record
