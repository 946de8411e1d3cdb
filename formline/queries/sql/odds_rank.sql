-- uses: pre_race_features
SELECT entry_id, rank_in_odds FROM pre_race_features
