"""Reference SQL queries for the expected output of the scoring jobs."""

from riskcard.plans.lender_sql import (
    ALL_BORROWER_VALUES,
    APPLICATION_SCORES,
    APPLICATION_VALUES,
    BORROWER_SCORES,
    FEATURE_LIST,
    OUTCOMES,
    band,
    encoded,
    scored,
    pivot_sql,
)

_ALL_MODELS = "SELECT model_name FROM stored_models"

SCALED_MODELS = """(
    SELECT *, pdo / ln(2) AS factor, base_score - factor * ln(base_odds) AS points_offset,
           (SELECT count(coefficient) FROM stored_binners WHERE model_name = m.model_name) AS k
    FROM stored_models m
)"""

BIN_POINTS = "points_offset / k - factor * (coefficient * woe + intercept / k)"

SCORE_APPLICANTS = f"""
SELECT application_id, revision, {FEATURE_LIST}, pd, score, {band()} AS risk_band
FROM {APPLICATION_SCORES} JOIN (
    SELECT application_id, {pivot_sql("CASE WHEN value > upper_cap THEN upper_cap ELSE value END")}
    FROM {encoded(APPLICATION_VALUES)} GROUP BY application_id
) USING (application_id)
"""

# One row per valid card, application and feature: the capped value and its matching bin, if any.
CARD_MATCHES = rf"""(
WITH bins AS (
    SELECT *, starts_with(bin_label, '[') AS has_low, ends_with(bin_label, ']') AS has_high,
           TRY_CAST(regexp_extract(bin_label, '^[\[(]([^,]+),[^,]+$', 1) AS DOUBLE) AS low,
           TRY_CAST(regexp_extract(bin_label, '^[^,]+,([^,]+)[\])]$', 1) AS DOUBLE) AS high
    FROM points_cards
), probes AS (
    SELECT DISTINCT card_name, feature, x FROM (
        SELECT *, unnest([0, bound, nextafter(bound, 'inf'), nextafter(bound, '-inf')]) AS x
        FROM (SELECT card_name, feature, unnest([low, high]) AS bound FROM bins)
    ) WHERE isfinite(x)
), faulty AS (
    SELECT card_name FROM bins WHERE bin_label <> 'Missing' AND (low IS NULL OR high IS NULL)
    UNION
    SELECT card_name FROM bins WHERE bin_label = 'Missing'
    GROUP BY card_name, feature HAVING count(*) > 1
    UNION
    SELECT card_name FROM probes JOIN bins USING (card_name, feature) GROUP BY card_name, feature, x
    HAVING count(*) FILTER (
        (x > low OR has_low AND x = low) AND (x < high OR has_high AND x = high)) <> 1
), inputs AS (
    SELECT card_name, feature, application_id, points + 20 / ln(2) * coefficient * woe AS neutral,
           CASE WHEN value > upper_cap THEN upper_cap ELSE value END AS x
    FROM {APPLICATION_VALUES} JOIN points_cards USING (feature)
    WHERE bin_order = 0 AND card_name NOT IN (FROM faulty)
)
SELECT i.*, bin_label, woe, coefficient, points
FROM inputs i LEFT JOIN bins b ON i.card_name = b.card_name AND i.feature = b.feature AND (
    x IS NULL AND bin_label = 'Missing'
    OR (x > low OR has_low AND x = low) AND (x < high OR has_high AND x = high))
)"""

SCORE_FROM_POINTS = f"""
SELECT card_name, application_id, sum(coalesce(points, neutral)) AS score,
       1 / (1 + 50 * 2 ** ((score - 600) / 20)) AS pd, {band()} AS risk_band
FROM {CARD_MATCHES} GROUP BY card_name, application_id
"""

SCALE_SCORECARD = f"SELECT * EXCLUDE model_name FROM {BORROWER_SCORES}"

SCORECARD_POINTS = f"""
SELECT model_name, feature, bin::INT AS bin_order, is_missing,
       CASE WHEN bin > 0 THEN splits[bin] END AS lower_bound, splits[bin + 1] AS upper_bound,
       n_rows, n_rows / greatest(sum(n_rows) OVER (PARTITION BY model_name, feature), 1) AS share,
       n_bads / greatest(n_rows, 1) AS bad_rate,
       {BIN_POINTS} AS points, round_even(points, 0)::INT AS points_rounded
FROM (
    SELECT *, bin = len(woes) AS is_missing, coalesce(woes[bin + 1], missing_woe) AS woe,
           coalesce(bads[bin + 1], missing_bads) AS n_bads,
           coalesce(goods[bin + 1], missing_goods) + n_bads AS n_rows
    FROM (SELECT *, unnest(range(len(woes) + 1)) AS bin FROM stored_binners)
) JOIN {SCALED_MODELS} USING (model_name)
WHERE coefficient IS NOT NULL AND (n_rows > 0 OR NOT is_missing)
"""

ROUNDED_POINTS_IMPACT = f"""
SELECT {band()} AS exact_band, {band("rounded")} AS rounded_band, count(*) AS n_rows,
       avg(abs(rounded - score)) AS mean_error, max(abs(rounded - score)) AS max_error
FROM {APPLICATION_SCORES} JOIN (
    SELECT application_id, coalesce(sum(round_even({BIN_POINTS}, 0)), 0) AS rounded
    FROM {encoded(APPLICATION_VALUES)} JOIN {SCALED_MODELS} USING (model_name)
    GROUP BY application_id
) USING (application_id) GROUP BY ALL
"""

MODEL_ROUNDTRIP = f"""
SELECT model_name, borrower_id, pd, score
FROM {scored(ALL_BORROWER_VALUES, "borrower_id", _ALL_MODELS)}
"""

RISK_BAND_MIX = f"""
SELECT partner_id, {band()} AS risk_band, channel, count(*) AS n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY partner_id) AS share, avg(pd) AS mean_pd
FROM {APPLICATION_SCORES} LEFT JOIN partners USING (partner_id)
GROUP BY partner_id, risk_band, channel
"""

RESCORE_BAND_MIGRATION = f"""
SELECT {band("earlier.score")} AS previous_band, {band("later.score")} AS current_band,
       count(*) AS n_rows, n_rows / sum(n_rows) OVER () AS share,
       avg(later.score - earlier.score) AS mean_score_change,
       count(bad) AS n_outcomes, avg(bad) AS bad_rate
FROM {APPLICATION_SCORES} later
JOIN {scored(APPLICATION_VALUES, "application_id", "'previous'")} earlier USING (application_id)
LEFT JOIN {OUTCOMES} USING (application_id) GROUP BY previous_band, current_band
"""
