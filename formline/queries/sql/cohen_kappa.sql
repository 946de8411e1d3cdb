-- uses: agreement_metrics
SELECT model_name, kappa FROM agreement_metrics
