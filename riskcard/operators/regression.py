"""Logistic regression and collinearity diagnostics for Weight of Evidence (WoE) features.

Encoded data has at most one distinct row per combination of bins. A single scan aggregates the
table into these covariate patterns with their counts, and MLlib iterates over the patterns only.
The result is identical to a row-level fit. The patterns are repartitioned and checkpointed once,
so refitting on a subset of features needs only a projection.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.errors import PySparkException
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskcard.cluster import (
    cached,
    checkpoint,
    collect_bounded,
    repartition_deterministically,
)
from riskcard.errors import FitError
from riskcard.operators.frames import class_counts, class_totals, create_local_df, stack
from riskcard.operators.scoring import woe_column

INTERCEPT = "const"
MAX_ITERATIONS = 200
MAX_P_VALUE = 0.05
MAX_VIF = 5.0

_TOLERANCE = 1e-9
_SMALLEST_P_VALUE = 1e-300
# A residual sum-of-squares fraction this small is treated as floating-point noise.
_COLLINEARITY_TOLERANCE = 1e-11
# A standard error this large, normalised to a sample size of one, indicates a flat likelihood.
_UNIDENTIFIED_THRESHOLD = 1e6


@dataclass(frozen=True)
class CoefficientEstimate:
    """A fitted coefficient and its Wald test."""

    feature: str
    coefficient: float
    std_error: float

    @property
    def z_value(self) -> float:
        return self.coefficient / self.std_error

    @property
    def p_value(self) -> float:
        """Two-sided p-value, computed with ``erfc`` for accuracy in the extreme tail."""
        p_value = math.erfc(abs(self.z_value) / math.sqrt(2))
        return p_value if p_value >= _SMALLEST_P_VALUE else 0.0

    @property
    def has_expected_sign(self) -> bool:
        """Whether this is the intercept or a negative slope, since higher WoE means lower risk."""
        return self.feature == INTERCEPT or self.coefficient < 0

    @property
    def is_significant(self) -> bool:
        return self.feature == INTERCEPT or self.p_value <= MAX_P_VALUE


class DesignMatrix:
    """Covariate patterns of an encoded table, with the moments used to check estimability."""

    def __init__(
        self, patterns_df: DataFrame, features: Sequence[str], moments: Sequence[Row]
    ):
        self.features = list(features)
        self.goods, self.bads = (
            (moments[0].goods, moments[0].bads) if moments else (0, 0)
        )
        self.n_rows = self.goods + self.bads
        self._patterns = patterns_df
        self._index = {name: i for i, name in enumerate([INTERCEPT, *features])}
        self._moments = {row.position: row for row in moments}
        self._gram = np.zeros((len(self._index), len(self._index)))
        for row in moments:
            self._gram[row.position] = row.products

    def require_both_classes(self) -> None:
        if not self.goods or not self.bads:
            raise FitError(
                f"A fit needs both classes: {self.goods} goods and {self.bads} bads"
            )

    def defect(self, feature: str, covariates: Sequence[str] = ()) -> str | None:
        """Return why a feature has no unique, finite coefficient given ``covariates``, or None."""
        self.require_both_classes()
        stats = self._moments[self._index[feature]]
        if (
            stats.lowest_good
            == stats.highest_good
            == stats.lowest_bad
            == stats.highest_bad
        ):
            return "constant"
        if (
            self._unexplained(feature, [INTERCEPT, *covariates])
            <= _COLLINEARITY_TOLERANCE
        ):
            return "collinear"
        if (
            stats.highest_bad <= stats.lowest_good
            or stats.highest_good <= stats.lowest_bad
        ):
            return "separating"
        return None

    def fit(
        self, features: Sequence[str], max_iterations: int = MAX_ITERATIONS
    ) -> list[CoefficientEstimate]:
        """Return the unpenalised maximum-likelihood estimates, with the intercept first."""
        self.require_both_classes()
        for position, feature in enumerate(features):
            if defect := self.defect(feature, features[:position]):
                raise FitError(
                    f"The fit is singular or unbounded: {feature} is {defect}"
                )
        if any(map(self._differs_by_class, features)):
            coefficients, std_errors = self._iterate(features, max_iterations)
        else:
            coefficients, std_errors = self._base_rate_fit(features)
        return list(
            map(
                CoefficientEstimate,
                [INTERCEPT, *features],
                coefficients,
                std_errors.tolist(),
            )
        )

    def inflation_factors(
        self, features: Sequence[str], centred: bool = False
    ) -> dict[str, float | None]:
        """Return each feature's variance inflation factor, or None if it is perfectly collinear.

        The auxiliary regressions include an intercept only if ``centred`` is true.
        """
        intercept_terms = [INTERCEPT] if centred else []
        vifs = {}
        for feature in features:
            other_features = [name for name in features if name != feature]
            baseline_residual = self._unexplained(feature, intercept_terms)
            full_residual = self._unexplained(feature, intercept_terms + other_features)
            vifs[feature] = (
                baseline_residual / full_residual
                if full_residual > _COLLINEARITY_TOLERANCE
                else None
            )
        return vifs

    def _iterate(
        self, features: Sequence[str], max_iterations: int
    ) -> tuple[list[float], np.ndarray]:
        regression = GeneralizedLinearRegression(
            family="binomial",
            weightCol="weight",
            maxIter=max_iterations,
            tol=_TOLERANCE,
        )
        with cached(self._examples(features)) as training_df:
            model = regression.fit(training_df)
        summary = model.summary
        if summary.numIterations >= max_iterations:
            raise FitError(f"The fit did not converge in {max_iterations} iterations")
        try:
            *slope_errors, intercept_error = summary.coefficientStandardErrors
        except PySparkException as error:
            raise FitError("The fit is singular: it has no standard errors") from error
        std_errors = np.array([intercept_error, *slope_errors])
        if not np.all(std_errors < _UNIDENTIFIED_THRESHOLD):
            raise FitError(
                "The fit is unbounded: the features together separate the classes"
            )
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
        return coefficients, std_errors / math.sqrt(self.n_rows)

    def _differs_by_class(self, feature: str) -> bool:
        stats = self._moments[self._index[feature]]
        return not math.isclose(
            stats.mean_good, stats.mean_bad, rel_tol=1e-12, abs_tol=1e-15
        )

    def _base_rate_fit(self, features: Sequence[str]) -> tuple[list[float], np.ndarray]:
        """Fit in closed form when no feature is informative, as MLlib gives no standard errors."""
        indices = [self._index[name] for name in [INTERCEPT, *features]]
        fisher_information = self._gram[np.ix_(indices, indices)] * (
            self.goods * self.bads / self.n_rows**2
        )
        coefficients = [math.log(self.bads / self.goods), *[0.0] * len(features)]
        return coefficients, np.sqrt(np.diag(np.linalg.inv(fisher_information)))

    def _unexplained(self, feature: str, predictors: Sequence[str]) -> float:
        """Return the residual fraction of a feature's sum of squares after OLS on ``predictors``."""
        target_idx = self._index[feature]
        predictor_idx = [self._index[name] for name in predictors]
        sum_squares = self._gram[target_idx, target_idx]
        cross_products = self._gram[target_idx, predictor_idx]
        if sum_squares == 0:
            return 0.0
        slopes = np.linalg.lstsq(
            self._gram[np.ix_(predictor_idx, predictor_idx)], cross_products, rcond=None
        )[0]
        return min(1.0, float(1 - cross_products @ slopes / sum_squares))

    @cached_property
    def _laid_out(self) -> DataFrame:
        woe_cols = [woe_column(name) for name in self.features]
        return checkpoint(
            repartition_deterministically(
                self._patterns, self._moments[0].patterns, woe_cols
            )
        )

    def _examples(self, features: Sequence[str]) -> DataFrame:
        """Build MLlib training data for ``features``, weighting each pattern by its share of rows.

        MLlib initialises the solver from the weights. Normalised weights start it near even odds,
        where the iteration is stable; raw counts in the millions could make it diverge.
        """
        woe_cols = [woe_column(name) for name in features]
        row_count = F.col("goods") + F.col("bads")
        return self._laid_out.select(
            array_to_vector(F.array(*woe_cols)).alias("features"),
            (F.col("bads") / row_count).alias("label"),
            (row_count / self.n_rows).alias("weight"),
        )


def build_design(
    encoded_df: DataFrame, features: Sequence[str], label: str
) -> DesignMatrix:
    """Aggregate an encoded table into a design matrix for fitting any subset of ``features``."""
    return build_designs_by_group(encoded_df, features, label, by=()).get(
        (), DesignMatrix(encoded_df, features, [])
    )


def build_designs_by_group(
    encoded_df: DataFrame, features: Sequence[str], label: str, by: Sequence[str]
) -> dict[tuple, DesignMatrix]:
    """Build a ``DesignMatrix`` per group in one scan, keyed by low-cardinality ``by`` values."""
    patterns_df = encoded_df.groupBy(*by, *map(woe_column, features)).agg(
        *class_counts(label)
    )
    return _build_designs(patterns_df, features, by)


def build_design_from_counts(
    counts_df: DataFrame, features: Sequence[str]
) -> DesignMatrix:
    """Like ``build_design``, for encoded rows with possibly fractional ``goods`` and ``bads``."""
    non_empty_df = counts_df.where(F.col("goods") + F.col("bads") > 0)
    patterns_df = non_empty_df.groupBy(*map(woe_column, features)).agg(*class_totals())
    return _build_designs(patterns_df, features, by=()).get(
        (), DesignMatrix(patterns_df, features, [])
    )


def _build_designs(
    patterns_df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> dict[tuple, DesignMatrix]:
    patterns_df = checkpoint(patterns_df)
    value = F.col("value")
    goods = F.col("goods")
    bads = F.col("bads")
    terms = [F.lit(1.0), *(F.col(woe_column(name)) for name in features)]
    weighted_value = value * (goods + bads)
    moments_df = (
        stack(patterns_df, terms, keep=patterns_df.columns)
        .groupBy(*by, "position")
        .agg(
            F.array(*[F.sum(weighted_value * term) for term in terms]).alias(
                "products"
            ),
            F.count("*").alias("patterns"),
            F.sum(goods).alias("goods"),
            F.sum(bads).alias("bads"),
            F.try_divide(F.sum(goods * value), F.sum(goods)).alias("mean_good"),
            F.try_divide(F.sum(bads * value), F.sum(bads)).alias("mean_bad"),
            F.min(F.when(goods > 0, value)).alias("lowest_good"),
            F.max(F.when(goods > 0, value)).alias("highest_good"),
            F.min(F.when(bads > 0, value)).alias("lowest_bad"),
            F.max(F.when(bads > 0, value)).alias("highest_bad"),
        )
    )
    moments_by_group = defaultdict(list)
    for row in collect_bounded(moments_df, "combinations of group and feature"):
        moments_by_group[tuple(row[key] for key in by)].append(row)

    designs = {}
    for group, group_moments in moments_by_group.items():
        group_df = patterns_df
        for key, key_value in zip(by, group, strict=True):
            group_df = group_df.where(F.col(key).eqNullSafe(key_value))
        designs[group] = DesignMatrix(group_df, features, group_moments)
    return designs


def coefficient_table(
    spark: SparkSession, estimates: Sequence[CoefficientEstimate]
) -> DataFrame:
    """Return each coefficient with its Wald test and its sign and significance check results."""
    rows = [
        (
            estimate.feature,
            estimate.coefficient,
            estimate.std_error,
            estimate.z_value,
            estimate.p_value,
            "n/a" if estimate.feature == INTERCEPT else "negative",
            estimate.has_expected_sign,
            estimate.is_significant,
        )
        for estimate in estimates
    ]
    schema = (
        "feature string, coefficient double, std_error double, z_value double, p_value double, "
        "expected_sign string, passes_sign_check boolean, passes_significance_check boolean"
    )
    return create_local_df(spark, rows, schema)


def collinearity_table(
    spark: SparkSession, design: DesignMatrix, features: Sequence[str]
) -> DataFrame:
    """Return each feature's variance inflation factor and whether it is at most ``MAX_VIF``."""
    rows = [
        (feature, vif, vif is not None and vif <= MAX_VIF)
        for feature, vif in design.inflation_factors(features).items()
    ]
    return create_local_df(
        spark, rows, "feature string, vif double, passes_vif_check boolean"
    )
