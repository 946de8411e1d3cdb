SELECT model_name AS predictor, target, target_prediction FROM scored_entries
