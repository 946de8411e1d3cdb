-- uses: trainer_running_record
SELECT entry_id, trainer_wins FROM trainer_running_record
