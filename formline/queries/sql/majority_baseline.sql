-- uses: majority_predictions as predictions, class_report, confusion_measures
SELECT predictor AS target_type, label, (tp + fp > 0)::BIGINT AS majority_class, accuracy, "precision", recall, f1,
       support
FROM class_report JOIN confusion_measures USING (predictor)
