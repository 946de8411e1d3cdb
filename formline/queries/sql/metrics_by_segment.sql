-- uses: segment_predictions as predictions, confusion_measures
SELECT * EXCLUDE (kappa) FROM confusion_measures
