"""Reference SQL for the output of the monitoring streams once all input is processed."""

from riskcard.plans.lender_sql import (
    FORM_VALUES,
    MATURED_DECISIONS,
    band,
    encoded,
    psi_sql,
)
from riskcard.plans.monitoring_sql import MONTHLY_SCORE_PSI

STREAM_SCORE_PSI = f"""
SELECT month_start, n_rows, psi, psi >= 0.25 AS alert FROM ({MONTHLY_SCORE_PSI})
"""

_BIN_COUNTS = f"""(
    WITH placed AS (
        SELECT month_start AS period, feature, nullif(bin, -1) AS bin
        FROM {encoded(FORM_VALUES)} WHERE coefficient IS NOT NULL
    )
    SELECT *, 0 AS expected, 1 AS actual FROM placed
    UNION ALL
    SELECT period, feature, unnest(range(len(woes)) || [NULL]),
           unnest(goods || [missing_goods]) + unnest(bads || [missing_bads]), 0
    FROM (SELECT DISTINCT period, feature FROM placed) JOIN stored_binners USING (feature)
    WHERE model_name = 'current'
)"""

STREAM_BIN_DRIFT = f"""
SELECT period AS month_start, feature, n_rows, n_missing / n_rows AS missing_share, psi
FROM {psi_sql(_BIN_COUNTS)}
"""

STREAM_CALIBRATION_DRIFT = f"""
SELECT month_start, {band()} AS risk_band, count(*) AS n_rows, count(*) FILTER (bad = 1) AS bads,
       avg(pd) AS mean_pd, avg(bad) AS observed_bad_rate
FROM {MATURED_DECISIONS} WHERE pd IS NOT NULL AND score IS NOT NULL GROUP BY ALL
"""
