-- uses: favourite_predictions as predictions, confusion_measures
SELECT * FROM confusion_measures
