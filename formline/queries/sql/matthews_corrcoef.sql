-- uses: agreement_metrics
SELECT model_name, mcc FROM agreement_metrics
