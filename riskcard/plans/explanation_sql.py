"""Reference SQL for the explanation jobs."""

from riskcard.plans.lender_sql import (
    APPLICATION_SCORES,
    APPLICATION_VALUES,
    BORROWER_SCORES,
    BORROWER_VALUES,
    encoded,
)
from riskcard.plans.scoring_sql import CARD_MATCHES


def top_reasons(terms_sql: str, keys: str, value_expr: str) -> str:
    """Build SQL for the top five terms per key by absolute value, with rank and display text."""
    return f"""(
        SELECT *, coalesce(display_label, feature) AS characteristic,
               CASE WHEN {value_expr} > 0 THEN 'raises PD' ELSE 'lowers PD' END AS direction,
               row_number() OVER (PARTITION BY {keys} ORDER BY abs({value_expr}) DESC, feature_order)::INT
               AS reason_rank
        FROM {terms_sql} JOIN feature_specs USING (feature)
        WHERE {value_expr} IS NOT NULL QUALIFY reason_rank <= 5
    )"""


_ATTRIBUTIONS = f"""(
    WITH woes AS (FROM {encoded(BORROWER_VALUES)} WHERE coefficient IS NOT NULL)
    SELECT borrower_id, feature, coefficient * (woe - background) AS attribution,
           intercept + sum(coefficient * background) OVER (PARTITION BY borrower_id) AS base_value
    FROM woes JOIN stored_models USING (model_name) JOIN (
        SELECT feature, avg(woe) AS background FROM woes WHERE sample_name = 'train' GROUP BY ALL
    ) USING (feature) WHERE sample_name = 'test'
)"""

REASON_CODES = f"""
SELECT application_id, reason_rank, feature, characteristic, woe, coefficient,
       coefficient * woe AS contribution, direction
FROM {top_reasons(encoded(APPLICATION_VALUES), "application_id", "coefficient * woe")}
"""

_CARD_TERMS = (
    f"(SELECT *, coalesce(coefficient * woe, 0) AS contribution FROM {CARD_MATCHES})"
)

REASONS_FROM_POINTS = f"""
SELECT card_name, application_id, reason_rank, feature, characteristic, x AS feature_value,
       coalesce(bin_label, 'Missing') AS bin_label, coalesce(woe, 0) AS woe, contribution, direction
FROM {top_reasons(_CARD_TERMS, "card_name, application_id", "contribution")}
"""

ADVERSE_REASON_REVIEW = f"""
WITH high_risk AS (
    SELECT application_id, month_start, count(*) OVER (PARTITION BY month_start) AS n_high_risk
    FROM {APPLICATION_SCORES} WHERE score < 560
), cited AS (
    SELECT *, reason_rank = min(reason_rank) OVER (PARTITION BY application_id) AS leads
    FROM ({REASON_CODES}) JOIN high_risk USING (application_id) WHERE contribution > 0
)
SELECT month_start, feature, count(*) AS n_cited, count(*) FILTER (leads) AS n_leading,
       n_cited / max(n_high_risk) AS cited_share, avg(contribution) AS mean_contribution
FROM cited GROUP BY month_start, feature
"""

EXPLAIN_MODEL = f"""
SELECT feature, coalesce(display_label, feature) AS characteristic,
       avg(abs(attribution)) AS mean_abs_attribution, avg(attribution) AS mean_attribution,
       row_number() OVER (ORDER BY mean_abs_attribution DESC, feature_order)::INT importance_rank
FROM {_ATTRIBUTIONS} JOIN feature_specs USING (feature)
GROUP BY feature, display_label, feature_order
"""

LINEAR_ATTRIBUTIONS = f"FROM {_ATTRIBUTIONS}"

EXEMPLAR_REASONS = f"""
WITH test AS (FROM {BORROWER_SCORES} WHERE sample_name = 'test'), middle AS (
    SELECT pd FROM test QUALIFY abs(2 * row_number() OVER (ORDER BY pd) - count(*) OVER () - 1) <= 1
), examples AS (
    (SELECT 'highest_risk' AS example, * FROM test ORDER BY pd DESC, borrower_id LIMIT 1)
    UNION ALL
    (SELECT 'lowest_risk', * FROM test ORDER BY pd, borrower_id LIMIT 1)
    UNION ALL
    (SELECT 'median_risk', * FROM test WHERE pd IN (FROM middle) ORDER BY borrower_id LIMIT 1)
)
SELECT example, reason_rank, borrower_id, score, pd, bad,
       feature, characteristic, attribution, direction
FROM examples JOIN {top_reasons(_ATTRIBUTIONS, "borrower_id", "attribution")} USING (borrower_id)
"""
