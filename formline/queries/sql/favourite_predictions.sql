-- uses: split_labels, pre_race_features
SELECT target_type, split, target,
       coalesce(rank_in_odds <= list_position(['win', 'show', 'place'], target_type), false)::INT AS target_prediction
FROM split_labels JOIN pre_race_features USING (entry_id)
