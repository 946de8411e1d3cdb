-- uses: pre_race_features
SELECT entry_id, distance_furlongs FROM pre_race_features
