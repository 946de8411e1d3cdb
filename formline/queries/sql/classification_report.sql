-- uses: model_predictions as predictions, class_report
SELECT * RENAME (predictor AS model_name) FROM class_report
