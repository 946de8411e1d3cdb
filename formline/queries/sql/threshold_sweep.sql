-- uses: threshold_predictions as predictions, confusion_measures
SELECT model_name, threshold_pct, tp, fp, fn, tn, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall, mcc
FROM confusion_measures
