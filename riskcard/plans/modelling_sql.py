"""SQL definitions of the results of the modelling jobs that do not fit a model."""

from riskcard.plans.lender_sql import BORROWER_SCORES, discrimination_sql

FIT_STATISTICS = f"""
WITH scores AS (SELECT *, avg(bad) OVER (PARTITION BY sample_name) AS rate FROM {BORROWER_SCORES})
SELECT sample_name, n_rows, log_likelihood, null_log_likelihood,
       1 - log_likelihood / nullif(null_log_likelihood, 0) AS pseudo_r2,
       2 * (SELECT count(coefficient) + 1 FROM stored_binners WHERE model_name = 'current')
           - 2 * log_likelihood AS aic,
       auc
FROM (
    SELECT sample_name, sum(ln(CASE bad WHEN 1 THEN pd ELSE 1 - pd END)) AS log_likelihood,
           sum(ln(CASE bad WHEN 1 THEN rate ELSE 1 - rate END)) AS null_log_likelihood
    FROM scores GROUP BY sample_name
) JOIN {discrimination_sql("scores", "sample_name")} USING (sample_name)
"""
