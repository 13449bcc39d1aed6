"""Reference SQL queries for the outcome jobs that do not fit a model."""

from riskcard.plans.lender_sql import APPLICATION_VALUES, OUTCOMES, pivot_sql

MERGE_OUTCOMES = f"""
SELECT application_id, bad, reported_at::DATE AS reported_on,
       CASE WHEN earlier IS NULL THEN 'inserted'
            WHEN earlier <> bad THEN 'relabelled' ELSE 'same_label' END AS change_kind
FROM {OUTCOMES} LEFT JOIN (
    SELECT application_id, first(bad ORDER BY reported_at DESC, bad DESC) AS earlier
    FROM outcomes WHERE bad IS NOT NULL AND year(reported_at) < 2025 GROUP BY application_id
) USING (application_id)
"""

REDEVELOPMENT_SAMPLE = f"""
SELECT application_id, submitted_at::DATE AS observed_on, bad, {pivot_sql("value")}
FROM {APPLICATION_VALUES} JOIN {OUTCOMES} USING (application_id)
GROUP BY ALL HAVING count(*) FILTER (feature = 'age' AND raw <= 0) = 0
"""
