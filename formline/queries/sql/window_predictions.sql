SELECT model_name, target, target_prediction,
       date_trunc('week', make_timestamp(epoch_us(scored_at)))::DATE - unnest([0, 7, 14, 21]) AS window_start
FROM scored_entries
