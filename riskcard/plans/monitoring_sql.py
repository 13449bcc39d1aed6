"""Reference SQL queries for the monitoring jobs."""

from riskcard.plans.lender_sql import (
    APPLICATION_VALUES,
    BORROWER_VALUES,
    DECISIONS,
    FORM_VALUES,
    MATURED_DECISIONS,
    OUTCOMES,
    unpivot_account_scores,
    assign_band_sql,
    decile_psi_sql,
    discrimination_sql,
    encoded,
    scored,
)
from riskcard.plans.scoring_sql import BIN_POINTS, SCALED_MODELS
from riskcard.plans.validation_sql import band_edges_sql, with_monotonicity

_LOGGED_SCORES = f"(SELECT month_start AS period, 'score' AS feature, score AS value FROM {DECISIONS})"
_MATURED_WITH_PD = f"(FROM {MATURED_DECISIONS} WHERE pd IS NOT NULL)"

MONTHLY_SCORE_PSI = f"""
SELECT period AS month_start, n_rows, n_missing AS n_unscored, psi, interpretation
FROM {decile_psi_sql(unpivot_account_scores("train", ["score"]), _LOGGED_SCORES)}
"""

MONTHLY_FEATURE_PSI = f"""
SELECT period AS month_start, feature, n_rows, psi, interpretation
FROM {decile_psi_sql(BORROWER_VALUES, f"(SELECT *, month_start AS period FROM {APPLICATION_VALUES})")}
"""

MONTHLY_POINTS_SHIFT = f"""
WITH development AS (
    SELECT feature, sum(n * ({BIN_POINTS})) / sum(n) AS development_points
    FROM (
        SELECT *, unnest(woes || [missing_woe]) AS woe,
               unnest(goods || [missing_goods]) + unnest(bads || [missing_bads]) AS n
        FROM stored_binners WHERE model_name = 'current' AND coefficient IS NOT NULL
    ) JOIN {SCALED_MODELS} USING (model_name) GROUP BY feature
)
SELECT month_start, count(*) AS n_rows, feature, development_points,
       avg({BIN_POINTS}) AS mean_points, mean_points - development_points AS points_shift
FROM {encoded(APPLICATION_VALUES)} JOIN {SCALED_MODELS} USING (model_name)
JOIN development USING (feature) GROUP BY month_start, feature, development_points
"""

_MONTHLY_BANDS = f"""
SELECT month_start, {assign_band_sql("score")} AS score_band, count(*) AS n_rows,
       count(*) FILTER (bad = 1) AS bads, avg(bad) AS observed_bad_rate
FROM (SELECT *, {band_edges_sql("train", "score", 8)} AS edges FROM {MATURED_DECISIONS})
WHERE score IS NOT NULL GROUP BY month_start, score_band
"""

MONTHLY_RANK_ORDERING = with_monotonicity(_MONTHLY_BANDS, "PARTITION BY month_start")

CALIBRATION_DRIFT = f"""
SELECT month_start, {assign_band_sql("pd")} AS pd_band, count(*) AS n_rows, avg(pd) AS mean_pd,
       avg(bad) AS observed_bad_rate, observed_bad_rate - mean_pd AS drift
FROM (SELECT *, {band_edges_sql("train", "pd", 10)} AS edges FROM {_MATURED_WITH_PD})
GROUP BY month_start, pd_band
"""

VINTAGE_CURVES = f"""
WITH booked AS (FROM {DECISIONS} WHERE verdict = 'approve'), reports AS (
    SELECT application_id, reported_at, bad, date_diff('month', month_start, reported_at) AS age
    FROM outcomes JOIN booked USING (application_id) WHERE bad IS NOT NULL
), ages AS (
    SELECT application_id, month_start, unnest(generate_series(0, greatest(
        date_diff('month', month_start, (SELECT max(reported_at) FROM reports)), 0))) AS reached
    FROM booked
), states AS (
    SELECT ages.*, first(bad ORDER BY reported_at DESC, bad DESC) AS bad
    FROM ages LEFT JOIN reports ON ages.application_id = reports.application_id AND age <= reached
    GROUP BY ALL
)
SELECT month_start, reached::INT AS months_on_book, count(*) AS n_accounts,
       count(bad) AS n_outcomes, count(*) FILTER (bad = 1) AS bads,
       bads / n_accounts AS cumulative_bad_rate
FROM states GROUP BY month_start, reached
"""

DISCRIMINATION_BY_PARTNER = f"FROM {discrimination_sql(_MATURED_WITH_PD, 'partner_id')}"

OVERRIDE_MONITORING = f"""
SELECT month_start, channel, count(*) AS n_rows,
       count(score) FILTER (verdict IN ('approve', 'decline')) AS n_decided,
       count(*) FILTER (is_low) AS low_side, count(*) FILTER (is_high) AS high_side,
       (low_side + high_side) / nullif(n_decided, 0) AS override_rate,
       count(*) FILTER ((is_low OR is_high) AND coalesce(trim(override_reason, ' '), '') = '')
       AS unexplained,
       count(*) FILTER (verdict = 'refer') AS n_referred, n_rows - count(score) AS n_unscored,
       avg(bad) FILTER (is_low) AS low_side_bad_rate
FROM (
    SELECT *, verdict = 'approve' AND score < 560 AS is_low,
              verdict = 'decline' AND score >= 560 AS is_high
    FROM {DECISIONS}
) LEFT JOIN {OUTCOMES} USING (application_id) LEFT JOIN partners USING (partner_id)
GROUP BY month_start, channel
"""

INPUT_EXCEPTION_MONITORING = f"""
SELECT month_start, feature, count(*) AS n_rows,
       count(*) FILTER (coalesce(trim(typed, ' '), '') = '') AS n_blank,
       n_rows - count(raw) - n_blank AS n_unparseable, count(raw) - count(value) AS n_invalid,
       count(*) FILTER (value > upper_cap) AS n_capped, count(value) - n_capped AS n_clean
FROM {encoded(APPLICATION_VALUES)} GROUP BY month_start, feature
"""

MONITORING_REFRESH = f"""
SELECT month_start, stability.n_rows, psi AS score_psi, coalesce(ranking.n_rows, 0) AS n_outcomes,
       mean_pd, observed_bad_rate, auc
FROM ({MONTHLY_SCORE_PSI}) stability
LEFT JOIN {discrimination_sql(_MATURED_WITH_PD, "month_start")} ranking USING (month_start)
LEFT JOIN (
    SELECT month_start, avg(pd) AS mean_pd, avg(bad) AS observed_bad_rate
    FROM {_MATURED_WITH_PD} GROUP BY month_start
) USING (month_start)
"""

DEFAULT_SURVIVAL_CURVES = f"""
WITH spells AS (
    SELECT application_id, {assign_band_sql("score")} AS score_band, max(bad) AS defaulted,
           greatest(date_diff('month', any_value(month_start),
               coalesce(min(reported_at) FILTER (bad = 1), max(reported_at))), 0) AS age
    FROM (SELECT *, {band_edges_sql("train", "score", 8)} AS edges FROM {DECISIONS})
    JOIN outcomes USING (application_id)
    WHERE score IS NOT NULL AND bad IS NOT NULL GROUP BY application_id, score_band
), risk_sets AS (
    SELECT score_band, age_months, count(*) AS n_at_risk,
           count(*) FILTER (age = age_months AND defaulted = 1) AS n_defaults,
           count(*) FILTER (age = age_months AND defaulted = 0) AS n_censored
    FROM (SELECT DISTINCT score_band, age::INT AS age_months FROM spells)
    JOIN spells USING (score_band) WHERE age >= age_months GROUP BY ALL
)
SELECT *, product(1 - n_defaults / n_at_risk) OVER so_far AS survival,
       CASE WHEN n_defaults < n_at_risk THEN survival * sqrt(
           sum(n_defaults / n_at_risk / (n_at_risk - n_defaults)) OVER so_far) END AS std_error
FROM risk_sets WINDOW so_far AS (PARTITION BY score_band ORDER BY age_months)
"""

DECISION_REPLAY = f"""
SELECT application_id, verdict,
       max(revision) FILTER (received_at <= decided_at) AS known_revision,
       max(revision) AS latest_revision,
       arg_max(forms.score, revision) FILTER (received_at <= decided_at) AS known_score,
       arg_max(forms.score, revision) AS latest_score,
       (known_score < 560) <> (latest_score < 560) AS crosses_cutoff
FROM {DECISIONS}
LEFT JOIN {scored(FORM_VALUES, "application_id, revision, received_at")} forms
USING (application_id)
GROUP BY application_id, verdict
"""
