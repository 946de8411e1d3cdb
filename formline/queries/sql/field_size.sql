-- uses: pre_race_features
SELECT entry_id, field_size FROM pre_race_features
