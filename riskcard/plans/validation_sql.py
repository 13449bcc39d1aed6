"""Reference SQL queries for the validation jobs that use no sampling, approximation or fitting."""

from riskcard.plans.lender_sql import (
    unpivot_account_scores,
    assign_band_sql,
    decile_psi_sql,
    discrimination_sql,
    inner_edges_sql,
    roc_points_sql,
)
from riskcard.plans.profiling_sql import equal_width_bins
from riskcard.plans.validation import CHARACTERISTICS


def band_edges_sql(sample_name: str, column: str, n_bands: int) -> str:
    """Build a scalar subquery that lists a sample's inner band edges, to be aliased ``edges``."""
    return f"(SELECT edges FROM {inner_edges_sql(unpivot_account_scores(sample_name, [column]), n_bands)})"


def with_monotonicity(bands_query: str, partition_clause: str = "") -> str:
    """Add a ``rank_monotonic`` column: true if the bad rate never rises with the score band."""
    return f"""
        SELECT * EXCLUDE rises, count(*) FILTER (rises) OVER ({partition_clause}) = 0 AS rank_monotonic
        FROM (
            SELECT *, observed_bad_rate
                      > lag(observed_bad_rate) OVER ({partition_clause} ORDER BY score_band) AS rises
            FROM ({bands_query})
        )"""


def _roc_curve_sql(relation: str, group_col: str) -> str:
    return f"""(
        WITH points AS {roc_points_sql(relation, group_col)}
        SELECT {group_col}, pd AS threshold, tpr, fpr FROM points
        UNION ALL
        SELECT {group_col}, NULL, 0 * max(tpr), 0 * max(fpr) FROM points GROUP BY {group_col}
    )"""


_TEST_SCORES = "(FROM account_scores WHERE sample_name = 'test')"

_MODEL_PREDICTIONS = f"""(
    SELECT bad, unnest(['champion', 'challenger']) AS model_name, unnest([pd, challenger_pd]) AS pd
    FROM {_TEST_SCORES} WHERE challenger_pd IS NOT NULL
)"""

SCORE_SUMMARY = """
SELECT sample_name, count(*) AS n_rows, avg(bad) AS bad_rate,
       avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score,
       first(pd ORDER BY score DESC, account_id) AS best_pd,
       first(pd ORDER BY score, account_id) AS worst_pd
FROM account_scores GROUP BY sample_name
"""

SCORE_DENSITY = f"""
WITH bins AS (
    SELECT *, unnest((SELECT list(DISTINCT sample_name) FROM account_scores)) AS sample_name
    FROM {equal_width_bins("SELECT min(score) AS low, max(score) AS high FROM account_scores")}
)
SELECT b.sample_name, bin_no, lower_bound, upper_bound, count(score) AS n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY b.sample_name) / (upper_bound - lower_bound) density
FROM bins b LEFT JOIN account_scores a
ON a.sample_name = b.sample_name AND score >= lower_bound AND (score < upper_bound OR bin_no = 50)
GROUP BY b.sample_name, bin_no, lower_bound, upper_bound
"""

DISCRIMINATION_BY_SAMPLE = f"FROM {discrimination_sql('account_scores', 'sample_name')}"

ROC_KS_CURVE = f"""
SELECT threshold, tpr, fpr, tpr - fpr AS ks_gap FROM {_roc_curve_sql(_TEST_SCORES, "sample_name")}
"""

CUTOFF_STRATEGY = f"""
SELECT (floor(score / 10) * 10)::BIGINT AS cutoff, sum(count(*)) OVER down::BIGINT AS n_approved,
       n_approved / sum(count(*)) OVER () AS approval_rate,
       sum(sum(bad)) OVER down / n_approved AS approved_bad_rate,
       1 - sum(sum(bad)) OVER down / nullif(sum(sum(bad)) OVER (), 0) AS bads_declined_share,
       1 - sum(sum(1 - bad)) OVER down / nullif(sum(sum(1 - bad)) OVER (), 0) goods_declined_share
FROM {_TEST_SCORES} GROUP BY cutoff WINDOW down AS (ORDER BY cutoff DESC)
"""

CHALLENGER_SWAP_SETS = f"""
SELECT champion_approves, challenger_approves, count(*) AS n_rows,
       n_rows / sum(n_rows) OVER () AS share, count(*) FILTER (bad = 0) AS goods,
       count(*) FILTER (bad = 1) AS bads, avg(bad) AS bad_rate
FROM (
    SELECT bad, score >= 560 AS champion_approves,
           rank() OVER (ORDER BY challenger_pd)
           <= count(*) FILTER (score >= 560) OVER () AS challenger_approves
    FROM {_TEST_SCORES} WHERE challenger_pd IS NOT NULL
) GROUP BY champion_approves, challenger_approves
"""

_SCORES_BY_SAMPLE = (
    "(SELECT sample_name AS feature, score AS value FROM account_scores)"
)

QUANTILE_BANDS = f"""
SELECT account_id, sample_name, score, {assign_band_sql("score")} AS score_band
FROM account_scores JOIN {inner_edges_sql(_SCORES_BY_SAMPLE, 8)} ON feature = sample_name
"""

RANK_ORDERING = with_monotonicity(f"""
SELECT {assign_band_sql("score")} AS score_band, count(*) AS n_rows,
       count(*) FILTER (bad = 1) AS bads, count(*) FILTER (bad = 0) AS goods,
       min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
       avg(pd) AS mean_pd, avg(bad) AS observed_bad_rate
FROM (SELECT *, {band_edges_sql("test", "score", 8)} AS edges FROM {_TEST_SCORES}) GROUP BY score_band
""")

CALIBRATION_TABLE = f"""
SELECT {assign_band_sql("pd")} AS pd_band, count(*) AS n_rows, avg(pd) AS mean_pd,
       avg(bad) AS observed_bad_rate, min(pd) AS min_pd, max(pd) AS max_pd
FROM (SELECT *, {band_edges_sql("test", "pd", 10)} AS edges FROM {_TEST_SCORES}) GROUP BY pd_band
"""

_PSI_COLUMNS = ["score", *CHARACTERISTICS]

PSI_SUMMARY = f"""
SELECT feature AS variable, n_bins, psi, interpretation
FROM {decile_psi_sql(unpivot_account_scores("train", _PSI_COLUMNS), unpivot_account_scores("test", _PSI_COLUMNS))}
"""

VALIDATE_HOLDOUT = f"""
SELECT * EXCLUDE sample_name,
       (SELECT bool_and(rank_monotonic) FROM ({RANK_ORDERING})) AS rank_monotonic,
       (SELECT psi FROM ({PSI_SUMMARY}) WHERE variable = 'score') AS score_psi
FROM {discrimination_sql(_TEST_SCORES, "sample_name")}
"""

PSI_NUMERIC = f"""
WITH deciles AS (FROM {inner_edges_sql(unpivot_account_scores("train", ["score"]), 10)} WHERE varies)
SELECT bin_no::INT AS bin_no, CASE WHEN bin_no > 1 THEN edges[bin_no - 1] END AS lower_bound,
       edges[bin_no] AS upper_bound,
       count(*) FILTER (sample_name = 'train') AS expected_rows,
       count(*) FILTER (sample_name = 'test') AS actual_rows,
       greatest(expected_rows / sum(expected_rows) OVER (), 1e-6) AS expected_share,
       greatest(actual_rows / sum(actual_rows) OVER (), 1e-6) AS actual_share,
       (actual_share - expected_share) * ln(actual_share / expected_share) AS psi_term
FROM (SELECT edges, unnest(range(1, len(edges) + 2)) AS bin_no FROM deciles) LEFT JOIN (
    SELECT sample_name, {assign_band_sql("score")} AS bin_no
    FROM (SELECT *, (SELECT edges FROM deciles) AS edges FROM account_scores)
) USING (bin_no) GROUP BY bin_no, edges QUALIFY sum(actual_rows) OVER () > 0
"""

MODEL_COMPARISON = f"""
SELECT model_name, n_rows, auc, gini, ks,
       auc - max(auc) FILTER (model_name = 'champion') OVER () AS auc_gain,
       ks - max(ks) FILTER (model_name = 'champion') OVER () AS ks_gain
FROM {discrimination_sql(_MODEL_PREDICTIONS, "model_name")}
"""

ROC_COMPARISON = f"FROM {_roc_curve_sql(_MODEL_PREDICTIONS, 'model_name')}"

AGE_GROUP_REVIEW = f"""
WITH aged AS (SELECT *, (floor(age / 10) * 10)::BIGINT AS age_from FROM {_TEST_SCORES})
SELECT aged.age_from, n_rows, avg(score) AS mean_score, avg(pd) AS mean_pd,
       avg(bad) AS observed_bad_rate, avg((score < 560)::INT) AS high_risk_share,
       avg((score < 560)::INT) FILTER (bad = 0) AS goods_high_risk_share, auc
FROM aged JOIN {discrimination_sql("aged", "age_from")} measured
ON aged.age_from IS NOT DISTINCT FROM measured.age_from GROUP BY ALL
"""
