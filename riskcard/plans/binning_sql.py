"""Reference SQL for the binning jobs that use stored or quantile split points."""

from riskcard.plans.lender_sql import (
    BORROWER_VALUES,
    encoded,
    quantile_bins,
    with_woe_iv,
    pivot_sql,
)

_PREBINS = quantile_bins(BORROWER_VALUES)

_STORED_BINS = f"""(
    WITH placed AS (SELECT sample_name, feature, bin, bad FROM {encoded(BORROWER_VALUES)})
    SELECT sample_name, feature, bin, coefficient, len(woes) AS n_data_bins,
           count(*) FILTER (bad = 0) AS goods, count(*) FILTER (bad = 1) AS bads
    FROM (SELECT DISTINCT sample_name, feature FROM placed)
    JOIN (SELECT *, unnest(range(-1, len(woes))) AS bin FROM stored_binners) USING (feature)
    LEFT JOIN placed USING (sample_name, feature, bin)
    WHERE model_name = 'current' GROUP BY ALL
)"""

QUANTILE_PREBINS = f"FROM {_PREBINS} WHERE bin_order >= 0"

IV_RANKING = f"""
SELECT feature, iv, rank() OVER (ORDER BY iv DESC)::INT AS iv_rank,
       CASE WHEN iv < 0.02 THEN 'not useful' WHEN iv < 0.10 THEN 'weak'
            WHEN iv < 0.30 THEN 'medium' WHEN iv < 0.50 THEN 'strong'
            ELSE 'suspiciously strong - review for leakage' END AS iv_band,
       n_data_bins, iv >= 0.02 AS selected_for_modeling, iv > 0.50 AS review_flag
FROM (
    SELECT feature, sum(iv ORDER BY iv) AS iv, count(*)::INT - 1 AS n_data_bins
    FROM {with_woe_iv(_PREBINS)} GROUP BY feature
)
"""

_POOLED_BINS = f"""(
    SELECT feature, bin, n_data_bins, sum(goods)::BIGINT AS goods, sum(bads)::BIGINT AS bads
    FROM {_STORED_BINS} GROUP BY ALL
)"""

WOE_BIN_TABLE = f"""
WITH bins AS (
    SELECT *, CASE WHEN goods > 0 AND bads > 0
                   THEN (g * ln(2 * g / (g + b)) + b * ln(2 * b / (g + b))) / 2 ELSE 0 END AS js
    FROM {with_woe_iv(_POOLED_BINS)}
)
SELECT feature, bin::INT AS bin_order, bin_kind, (goods + bads)::BIGINT AS n_rows,
       n_rows / max(n_rows) OVER (PARTITION BY feature) AS share,
       goods::BIGINT AS goods, bads::BIGINT AS bads, bads / greatest(n_rows, 1) AS bad_rate,
       woe, iv, js
FROM (
    SELECT feature, bin, 'data' AS bin_kind, goods, bads, woe, iv, js FROM bins WHERE bin >= 0
    UNION ALL
    SELECT feature, n_data_bins, 'special', 0, 0, 0, 0, 0 FROM bins WHERE bin = -1
    UNION ALL
    SELECT feature, n_data_bins + 1, 'missing', goods, bads, woe, iv, js FROM bins WHERE bin = -1
    UNION ALL
    SELECT feature, n_data_bins + 2, 'total', sum(goods), sum(bads), NULL, sum(iv), sum(js)
    FROM bins GROUP BY feature, n_data_bins
)
"""

BIN_DIAGNOSTICS = f"""
SELECT sample_name, feature, bin::INT AS bin_order,
       coalesce(display_label, feature) AS characteristic, goods + bads AS n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY sample_name, feature) AS share,
       bads / greatest(n_rows, 1) AS bad_rate, woe
FROM {with_woe_iv(_STORED_BINS, "PARTITION BY sample_name, feature")} JOIN feature_specs USING (feature)
WHERE coefficient IS NOT NULL
"""

WOE_TRANSFORM = f"""
SELECT borrower_id, bad, {pivot_sql("woe", "_woe")} FROM {encoded(BORROWER_VALUES)} GROUP BY ALL
"""

_DEBT_BY_REGIME = f"""(
    SELECT no_income AS feature, debt AS value, bad FROM (
        SELECT borrower_id, bad, max(value) FILTER (feature = 'debt_ratio') AS debt,
               max(value) FILTER (feature = 'monthly_income') IS NULL AS no_income
        FROM {BORROWER_VALUES} GROUP BY borrower_id, bad
    )
)"""

INCOME_REGIME_BINS = f"""
SELECT feature AS income_missing, bin_order, lower_bound, upper_bound, goods, bads, woe, iv
FROM {with_woe_iv(quantile_bins(_DEBT_BY_REGIME), within="")}
"""
