-- uses: model_predictions as predictions, confusion_measures
SELECT * RENAME (predictor AS model_name) FROM confusion_measures
