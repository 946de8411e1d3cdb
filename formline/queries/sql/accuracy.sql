-- uses: agreement_metrics
SELECT model_name, accuracy FROM agreement_metrics
