"""Shared DuckDB fragments for the SQL definitions. Subqueries are wrapped in parentheses."""

from collections.abc import Sequence

from riskcard.plans.lender import FEATURE_NAMES

FEATURE_LIST = ", ".join(FEATURE_NAMES)


def number(expr: str) -> str:
    """Parse a string expression as a finite double, or null if it is invalid."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    cast = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast}) THEN {cast} END"


def band(score: str = "score") -> str:
    """Map a score to its risk band."""
    return f"""
        CASE WHEN {score} >= 620 THEN 'Low risk'
             WHEN {score} >= 560 THEN 'Medium risk' ELSE 'High risk' END"""


def unpivot_sql(table: str, columns: Sequence[str], value_col: str = "value") -> str:
    """Unpivot ``columns`` to long format, with the column name in ``feature``."""
    return f"(FROM {table} UNPIVOT INCLUDE NULLS ({value_col} FOR feature IN ({', '.join(columns)})))"


def pivot_sql(value: str, suffix: str = "") -> str:
    """Build the aggregates that pivot long-format rows back to one column per feature."""
    return ", ".join(
        f"max({value}) FILTER (feature = '{name}') AS {name}{suffix}"
        for name in FEATURE_NAMES
    )


def quantiles(values: str, n_bins: int) -> str:
    """Compute each feature's interpolated quantile ``q`` at position ``(n - 1) * k / n_bins``."""
    return f"""(
        SELECT feature, k, value + coalesce(above - value, 0) * ((n - 1) * k % {n_bins} / {n_bins}) q
        FROM (
            SELECT feature, value, lead(value) OVER sorted AS above,
                   row_number() OVER sorted - 1 AS place, count(*) OVER (PARTITION BY feature) AS n
            FROM {values} WHERE value IS NOT NULL
            WINDOW sorted AS (PARTITION BY feature ORDER BY value)
        ) JOIN range({n_bins + 1}) steps(k) ON place = (n - 1) * k // {n_bins}
    )"""


def inner_edges_sql(values: str, n_bins: int) -> str:
    """Compute each feature's distinct quantiles, excluding min and max, and whether it varies."""
    return f"""(
        SELECT feature, list_sort(list(DISTINCT q))[2:-2] AS edges, min(q) < max(q) AS varies
        FROM {quantiles(values, n_bins)} GROUP BY feature
    )"""


def assign_band_sql(value: str) -> str:
    """Assign a value to one of the right-closed bands defined by ``edges``."""
    return f"(1 + len(list_filter(edges, lambda edge: edge < {value})))::INT"


def encoded(values: str, models: str = "'current'") -> str:
    """Add the ``bin`` and ``woe`` of each long-format value under the given stored models."""
    return f"""(
        SELECT *,
               CASE WHEN value IS NULL THEN -1
                    ELSE len(list_filter(splits, lambda s: s <= least(value, upper_cap))) END bin,
               CASE WHEN bin = -1 THEN missing_woe ELSE woes[bin + 1] END AS woe
        FROM {values} JOIN stored_binners USING (feature) WHERE model_name IN ({models})
    )"""


def scored(values: str, keys: str, models: str = "'current'") -> str:
    """Compute ``log_odds``, ``pd`` and ``score`` for each key and model."""
    return f"""(
        SELECT {keys}, model_name, intercept + terms AS log_odds, 1 / (1 + exp(-log_odds)) AS pd,
               base_score - pdo / ln(2) * (ln(base_odds) + log_odds) AS score
        FROM (
            SELECT {keys}, model_name, coalesce(sum(coefficient * woe ORDER BY feature), 0) AS terms
            FROM {encoded(values, models)} GROUP BY ALL
        ) JOIN stored_models USING (model_name)
    )"""


def roc_points_sql(table: str, by: str) -> str:
    """Count goods and bads per group and distinct ``pd``, with TPR and FPR at that threshold."""
    return f"""(
        SELECT {by}, pd, goods, bads,
               sum(bads) OVER down / nullif(sum(bads) OVER whole, 0) AS tpr,
               sum(goods) OVER down / nullif(sum(goods) OVER whole, 0) AS fpr,
               bads / nullif(sum(bads) OVER whole, 0) AS rise,
               goods / nullif(sum(goods) OVER whole, 0) AS run
        FROM (SELECT {by}, pd, sum(1 - bad) AS goods, sum(bad) AS bads FROM {table} GROUP BY ALL)
        WINDOW whole AS (PARTITION BY {by}), down AS (PARTITION BY {by} ORDER BY pd DESC)
    )"""


def discrimination_sql(table: str, by: str) -> str:
    """Compute the row count, trapezoidal ROC AUC, Gini, KS and Brier score per group."""
    return f"""(
        SELECT {by}, sum(goods + bads)::BIGINT AS n_rows, sum(bads)::BIGINT AS bads,
               sum(run * (tpr - rise / 2)) AS auc, 2 * auc - 1 AS gini, max(tpr - fpr) AS ks,
               sum(goods * pd ** 2 + bads * (1 - pd) ** 2) / n_rows AS brier
        FROM {roc_points_sql(table, by)} GROUP BY {by}
    )"""


def psi_sql(bins: str) -> str:
    """Compute PSI per ``period`` and ``feature`` from ``expected`` and ``actual`` bin counts."""
    return f"""(
        SELECT period, feature, sum(actual)::BIGINT AS n_rows,
               sum(actual * (bin IS NULL)::INT)::BIGINT AS n_missing,
               count(*) FILTER (expected + actual > 0)::INT AS n_bins,
               CASE WHEN sum(expected) > 0 AND n_rows > 0 THEN sum((a - e) * ln(a / e)) END AS psi,
               CASE WHEN psi < 0.10 THEN 'no significant shift'
                    WHEN psi < 0.25 THEN 'moderate shift - monitor'
                    WHEN psi >= 0.25 THEN 'significant shift' END AS interpretation
        FROM (
            SELECT *, greatest(expected / nullif(sum(expected) OVER whole, 0), 1e-6) AS e,
                      greatest(actual / nullif(sum(actual) OVER whole, 0), 1e-6) AS a
            FROM (
                SELECT period, feature, bin, sum(expected) AS expected, sum(actual) AS actual
                FROM {bins} GROUP BY ALL
            ) WINDOW whole AS (PARTITION BY period, feature)
        ) GROUP BY period, feature
    )"""


def decile_psi_sql(expected: str, actual: str) -> str:
    """Apply ``psi_sql`` to each period's long-format values, binned on the expected deciles."""
    bin_expr = f"CASE WHEN varies AND value IS NOT NULL THEN {assign_band_sql('value')} ELSE value END"
    edges = inner_edges_sql(expected, 10)
    return psi_sql(f"""(
        SELECT period, feature, {bin_expr} AS bin, 0 AS expected, 1 AS actual
        FROM {actual} LEFT JOIN {edges} USING (feature)
        UNION ALL
        SELECT period, feature, bin, n, 0
        FROM (
            SELECT feature, {bin_expr} AS bin, count(*) AS n
            FROM {expected} LEFT JOIN {edges} USING (feature) GROUP BY ALL
        ) JOIN (SELECT DISTINCT period, feature FROM {actual}) USING (feature)
    )""")


def quantile_bins(values: str) -> str:
    """Count goods and bads in each feature's equal-frequency bins; bin -1 holds missing values."""
    return f"""(
        WITH cuts AS (
            SELECT feature, coalesce(list_sort(list(DISTINCT q) FILTER (k < 20))[2:], []) AS cuts
            FROM (SELECT DISTINCT feature FROM {values})
            LEFT JOIN {quantiles(values, 20)} USING (feature) GROUP BY feature
        ), placed AS (
            SELECT feature, bad,
                   CASE WHEN value IS NULL THEN -1
                        ELSE len(list_filter(cuts, lambda cut: cut <= value)) END AS bin_order
            FROM {values} JOIN cuts USING (feature)
        )
        SELECT feature, bin_order::INT AS bin_order,
               CASE WHEN bin_order > 0 THEN cuts[bin_order] END AS lower_bound,
               CASE WHEN bin_order >= 0 THEN cuts[bin_order + 1] END AS upper_bound,
               count(*) FILTER (bad = 0) AS goods, count(*) FILTER (bad = 1) AS bads
        FROM (SELECT *, unnest(range(-1, len(cuts) + 1)) AS bin_order FROM cuts)
        LEFT JOIN placed USING (feature, bin_order) GROUP BY ALL
    )"""


def with_woe_iv(bins: str, within: str = "PARTITION BY feature") -> str:
    """Add each bin's share of goods (``g``), share of bads (``b``), ``woe`` and ``iv``."""
    return f"""(
        SELECT *, goods / sum(goods) OVER ({within}) AS g, bads / sum(bads) OVER ({within}) AS b,
               CASE WHEN goods > 0 AND bads > 0 THEN ln(g / b) ELSE 0 END AS woe,
               CASE WHEN goods > 0 AND bads > 0 THEN (g - b) * woe ELSE 0 END AS iv
        FROM {bins}
    )"""


def unpivot_account_scores(sample_name: str, columns: Sequence[str]) -> str:
    """Unpivot the given columns of ``account_scores`` to long format, for one sample."""
    accounts = "(SELECT *, sample_name AS period FROM account_scores)"
    return (
        f"(FROM {unpivot_sql(accounts, columns)} WHERE sample_name = '{sample_name}')"
    )


IS_INVALID = "(feature = 'age' AND raw <= 0 OR starts_with(feature, 'late_') AND raw IN (96, 98))"

ALL_BORROWER_VALUES = f"""(
    SELECT *, CASE WHEN observed_on < DATE '2022-01-01' THEN 'train' ELSE 'test' END sample_name,
           CASE WHEN NOT isnan(raw) AND NOT {IS_INVALID} THEN raw END AS value
    FROM {unpivot_sql("borrowers", FEATURE_NAMES, "raw")}
)"""

BORROWER_VALUES = f"""(
    FROM {ALL_BORROWER_VALUES}
    WHERE bad IS NOT NULL AND borrower_id NOT IN (SELECT borrower_id FROM borrowers WHERE age <= 0)
)"""

BORROWER_SCORES = scored(BORROWER_VALUES, "borrower_id, sample_name, bad")

_FORMS = "(SELECT DISTINCT * EXCLUDE remark FROM applicant_forms)"

FORM_VALUES = f"""(
    SELECT *, date_trunc('month', submitted_at)::DATE AS month_start, {number("typed")} AS raw,
           CASE WHEN NOT {IS_INVALID} THEN raw END AS value
    FROM {unpivot_sql(_FORMS, FEATURE_NAMES, "typed")}
)"""

APPLICATION_VALUES = f"""(
    FROM {FORM_VALUES} QUALIFY revision = max(revision) OVER (PARTITION BY application_id)
)"""

APPLICATION_SCORES = scored(
    APPLICATION_VALUES, "application_id, revision, partner_id, month_start"
)

DECISIONS = "(SELECT DISTINCT *, date_trunc('month', decided_at)::DATE month_start FROM decisions)"

OUTCOMES = """(
    FROM outcomes WHERE bad IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY reported_at DESC, bad DESC) = 1
)"""

MATURED_DECISIONS = f"(FROM {DECISIONS} JOIN {OUTCOMES} USING (application_id))"
