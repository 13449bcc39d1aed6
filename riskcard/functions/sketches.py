"""Approximate aggregates that use a single scan and fixed memory, with small known error bounds."""

from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# A KLL sketch of this size has a rank error below 0.02% with 99% confidence.
_KLL_K = 16_384
# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def sketch_quantiles(column: str, probabilities: Iterable[Fraction]) -> Column:
    """Return an array of approximate quantiles of a double column, or null if it has no values."""
    sketch = F.kll_sketch_agg_double(column, _KLL_K)
    ranks = F.lit([float(probability) for probability in probabilities])
    return F.when(F.count(column) > 0, F.kll_sketch_get_quantile_double(sketch, ranks))


def sketch_distinct_count(column: str) -> Column:
    """Estimate the number of distinct non-null values in a column of any type."""
    hashed = F.when(F.isnotnull(column), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _HLL_LG_CONFIG_K))
