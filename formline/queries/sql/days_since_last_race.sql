-- uses: pre_race_features
SELECT entry_id, days_since_last_race FROM pre_race_features
