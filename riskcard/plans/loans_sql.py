"""SQL definitions of the results of the loan jobs that do not fit a model."""

from riskcard.plans.lender_sql import (
    unpivot_sql,
    number,
    psi_sql,
    quantile_bins,
    with_woe_iv,
)
from riskcard.plans.loans import (
    CATEGORICAL_COLUMNS,
    LEAKAGE_NUMERIC_COLUMNS,
    LEAKAGE_TEXT_COLUMNS,
    ORIGINATION_NUMERIC_COLUMNS,
    ORIGINATION_TEXT_COLUMNS,
)
from riskcard.plans.profiling_sql import STATISTICS

_LOAN_BOOK = r"""(
    SELECT *,
           CASE loan_status
                WHEN 'Fully Paid' THEN 0
                WHEN 'Does not meet the credit policy. Status:Fully Paid' THEN 0
                WHEN 'Charged Off' THEN 1
                WHEN 'Does not meet the credit policy. Status:Charged Off' THEN 1
                WHEN 'Default' THEN 1 END AS bad,
           CASE WHEN regexp_full_match(issue_month, '[A-Za-z]{3}-\d{4}')
                THEN try_strptime(issue_month, '%b-%Y')::DATE END AS issue_date
    FROM (SELECT DISTINCT * FROM loans)
)"""

_CLOSED_LOANS = f"(FROM {_LOAN_BOOK} WHERE bad IS NOT NULL)"

PREPARE_LOANS = f"""
SELECT loan_id, bad AS default_target, issue_date,
       {", ".join(ORIGINATION_NUMERIC_COLUMNS + ORIGINATION_TEXT_COLUMNS)}
FROM {_CLOSED_LOANS}
"""

LOAN_VINTAGE_SPLIT = f"""
SELECT issue_date,
       CASE WHEN issue_date IS NULL THEN 'undated' WHEN year(issue_date) < 2022 THEN 'train'
            WHEN year(issue_date) = 2022 THEN 'test' ELSE 'out_of_time' END AS sample_name,
       count(*) AS n_loans, count(bad) AS n_finished, count(*) FILTER (bad = 1) AS bads,
       avg(bad) AS bad_rate
FROM {_LOAN_BOOK} GROUP BY issue_date
"""

LOAN_PROFILE = f"""
SELECT feature AS column_name, count(entry) AS non_null_count,
       count(*) - count(entry) AS missing_count, missing_count / count(*) AS missing_share,
       count(DISTINCT entry) AS unique_count, {STATISTICS}
FROM (
    SELECT feature, entry, {number("entry")} AS value
    FROM {unpivot_sql(_LOAN_BOOK, ORIGINATION_TEXT_COLUMNS, "entry")}
    UNION ALL
    SELECT feature, (value + 0)::VARCHAR, value FROM {unpivot_sql(_LOAN_BOOK, ORIGINATION_NUMERIC_COLUMNS)}
) GROUP BY feature
"""

LOAN_LEAKAGE_SCREEN = f"""
SELECT feature AS variable, feature IN {LEAKAGE_NUMERIC_COLUMNS} AS post_origination,
       count(*)::INT - 1 AS n_data_bins,
       count(*) FILTER ((goods = 0) <> (bads = 0))::INT AS one_class_bins,
       sum(iv) AS iv, sum(iv) > 0.50 AS review_flag
FROM {with_woe_iv(quantile_bins(unpivot_sql(_CLOSED_LOANS, ORIGINATION_NUMERIC_COLUMNS + LEAKAGE_NUMERIC_COLUMNS)))}
GROUP BY feature
"""

_ENCODED_TEXT_COLUMNS = (
    *CATEGORICAL_COLUMNS,
    "employment_years",
    *LEAKAGE_TEXT_COLUMNS,
)

_CATEGORY_BINS = f"""(
    SELECT feature, CASE WHEN is_common THEN value END AS category,
           CASE WHEN value IS NULL THEN 'missing'
                WHEN is_common THEN 'category' ELSE 'rare' END AS bin_kind,
           count(*) FILTER (bad = 0) AS goods, count(*) FILTER (bad = 1) AS bads
    FROM (
        SELECT *, 20 * count(*) OVER (PARTITION BY feature, value)
                  >= count(*) OVER (PARTITION BY feature) AS is_common
        FROM {unpivot_sql(_CLOSED_LOANS, _ENCODED_TEXT_COLUMNS)}
    ) GROUP BY ALL
)"""

LOAN_CATEGORY_BINS = f"""
SELECT feature AS variable, feature IN {LEAKAGE_TEXT_COLUMNS} AS post_origination, bin_kind, category,
       goods, bads, woe, iv, sum(iv) OVER (PARTITION BY feature) AS variable_iv
FROM {with_woe_iv(_CATEGORY_BINS)}
"""

_CATEGORY_COUNTS = f"""(
    SELECT 'newer' AS period, feature, value AS bin,
           (year(issue_date) < 2022)::INT AS expected, 1 - expected AS actual
    FROM {unpivot_sql(_LOAN_BOOK, CATEGORICAL_COLUMNS)} WHERE issue_date IS NOT NULL
)"""

PSI_CATEGORICAL = f"""
SELECT feature AS variable, n_bins, psi, interpretation FROM {psi_sql(_CATEGORY_COUNTS)}
"""
