-- uses: trainer_running_record
SELECT entry_id, trainer_entries FROM trainer_running_record
