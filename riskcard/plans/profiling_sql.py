"""Reference SQL queries for the profiling jobs."""

from riskcard.plans.lender_sql import unpivot_sql
from riskcard.plans.profiling import PROFILED_COLUMNS

_VALUES = f"""(
    SELECT feature AS column_name, CASE WHEN NOT isnan(raw) THEN raw END AS value
    FROM {unpivot_sql("(SELECT * REPLACE (bad::DOUBLE AS bad) FROM borrowers)", PROFILED_COLUMNS, "raw")}
)"""

STATISTICS = """
    min(value) AS min_value, quantile_cont(value, 0.01) AS p01, median(value) AS median,
    avg(value) AS mean, quantile_cont(value, 0.99) AS p99, max(value) AS max_value"""


def equal_width_bins(range_query: str) -> str:
    """Build SQL for 50 equal-width bins between the ``low`` and ``high`` of a one-row query."""
    return f"""(
        SELECT bin_no::INT AS bin_no, low + (bin_no - 1) * width AS lower_bound,
               CASE WHEN bin_no = 50 THEN high ELSE low + bin_no * width END AS upper_bound
        FROM (
            SELECT *, (high - low) / 50 AS width, unnest(range(1, 51)) AS bin_no
            FROM (
                SELECT low - (low = high)::INT / 2 AS low, high + (low = high)::INT / 2 AS high
                FROM ({range_query}) WHERE low IS NOT NULL
            )
        )
    )"""


PROFILE_RAW_DATA = f"""
SELECT column_name, CASE column_name WHEN 'bad' THEN 'int' ELSE 'double' END AS data_type,
       count(value) AS non_null_count, count(*) - count(value) AS missing_count,
       missing_count / count(*) AS missing_share, count(DISTINCT value) AS unique_count,
       {STATISTICS}
FROM {_VALUES} GROUP BY column_name
"""

DESCRIBE_PERCENTILES = f"""
SELECT column_name, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std_dev,
       min(value) AS min_value, quantile_cont(value, 0.01) AS p01,
       quantile_cont(value, 0.05) AS p05, median(value) AS p50, quantile_cont(value, 0.95) AS p95,
       quantile_cont(value, 0.99) AS p99, max(value) AS max_value
FROM {_VALUES} GROUP BY column_name
"""

TARGET_DISTRIBUTION = """
SELECT bad, count(*) AS n_rows, n_rows / sum(n_rows) OVER () AS share FROM borrowers GROUP BY bad
"""

SENTINEL_COUNTS = f"""
SELECT column_name, sentinel_value, count(*) FILTER (value = sentinel_value) AS n_rows,
       n_rows / count(*) AS share
FROM (SELECT *, unnest([96, 98]) AS sentinel_value FROM {_VALUES})
WHERE starts_with(column_name, 'late_') GROUP BY column_name, sentinel_value
"""

MISSINGNESS_RANK = f"""
SELECT column_name, count(*) - count(value) AS missing_count,
       missing_count / count(*) AS missing_share,
       rank() OVER (ORDER BY missing_count DESC)::INT AS missing_rank
FROM {_VALUES} GROUP BY column_name HAVING missing_count > 0
"""

QUALITY_FINDINGS = """
SELECT count(*) AS n_rows, avg(bad) AS bad_rate,
       n_rows - count(*) FILTER (NOT isnan(monthly_income)) AS income_missing,
       income_missing / nullif(n_rows, 0) AS income_missing_share,
       n_rows - count(*) FILTER (NOT isnan(dependents)) AS dependents_missing,
       dependents_missing / nullif(n_rows, 0) AS dependents_missing_share,
       count(*) FILTER (age = 0) AS age_zero,
       count(*) FILTER (utilization > 1 AND NOT isnan(utilization)) AS utilization_above_one,
       utilization_above_one / nullif(n_rows, 0) AS utilization_above_one_share,
       quantile_cont(debt_ratio, 0.99) FILTER (NOT isnan(debt_ratio)) AS debt_ratio_p99,
       max(debt_ratio) FILTER (NOT isnan(debt_ratio)) AS debt_ratio_max
FROM borrowers
"""

_CLIPPED_RANGE = (
    "SELECT min(value) AS low, quantile_cont(value, 0.99) AS high FROM known"
)

CLIPPED_HISTOGRAM = f"""
WITH known AS (SELECT utilization AS value FROM borrowers WHERE NOT isnan(utilization))
SELECT bin_no, lower_bound, upper_bound, count(value) AS n_rows
FROM {equal_width_bins(_CLIPPED_RANGE)}
LEFT JOIN (SELECT least(value, quantile_cont(value, 0.99) OVER ()) AS value FROM known)
ON value >= lower_bound AND (value < upper_bound OR bin_no = 50) GROUP BY ALL
"""
