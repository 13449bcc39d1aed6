"""Reference SQL queries for the preparation job outputs that do not depend on random sampling."""

from riskcard.plans.lender_sql import BORROWER_VALUES

CLEANING_AUDIT = """
UNPIVOT (
    SELECT count(*) AS raw_rows, count(*) - count(bad) AS dropped_null_label,
           count(bad) FILTER (age <= 0) AS dropped_invalid_age,
           count(*) FILTER (kept) AS kept_rows,
           count(*) FILTER (kept AND late_30_59 IN (96, 98)) AS replaced_late_30_59,
           count(*) FILTER (kept AND late_60_89 IN (96, 98)) AS replaced_late_60_89,
           count(*) FILTER (kept AND late_90 IN (96, 98)) AS replaced_late_90
    FROM (SELECT *, bad IS NOT NULL AND (age <= 0) IS NOT TRUE AS kept FROM borrowers)
) ON COLUMNS(*) INTO NAME measure VALUE n
"""

SPLIT_SUMMARY = """
WITH sizes AS (
    SELECT count(*) AS n, sum(bad) AS bads, (n + 3) // 4 AS n_test,
           (2 * bads * n_test + n - 1) // (2 * n) AS test_bads
    FROM borrowers WHERE bad IS NOT NULL AND (age <= 0) IS NOT TRUE
)
FROM (
    SELECT 'test' AS sample_name, n_test AS n_rows, test_bads / n_rows AS bad_rate FROM sizes
    UNION ALL
    SELECT 'train', n - n_test, (bads - test_bads) / (n - n_test) FROM sizes
) WHERE n_rows > 0
"""

FIT_CAPS = f"""
WITH tails AS (FROM {BORROWER_VALUES} WHERE feature IN ('utilization', 'debt_ratio'))
SELECT feature, sample_name, cap, count(value) AS n_values,
       count(*) FILTER (value > cap) AS n_capped, avg(value) AS mean_before,
       avg(CASE WHEN value > cap THEN cap ELSE value END) AS mean_after
FROM tails LEFT JOIN (
    SELECT feature, quantile_cont(value, 0.995) AS cap
    FROM tails WHERE sample_name = 'train' GROUP BY feature
) USING (feature) GROUP BY ALL
"""
