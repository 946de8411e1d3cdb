-- The history with the trainer's full name, and whether the race key is complete.
SELECT *, trainer_first_name || ' ' || trainer_last_name AS trainer_full_name,
       race_date IS NOT NULL AND track_code IS NOT NULL AND race_number IS NOT NULL AS keyed
FROM race_entries
