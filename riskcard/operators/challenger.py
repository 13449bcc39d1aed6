"""A boosted-tree challenger model, used to measure the accuracy cost of a transparent scorecard."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from riskcard.operators.boosting import BoostingParams, Tree, fit_boosted_trees
from riskcard.spec import Dataset

# The trees do not support nulls. A sentinel below every real value lets one split isolate them.
_MISSING_SENTINEL = "-1e300D"
# Whole-stage codegen would put all trees in one method, too large for the JVM to compile. A lambda
# excludes the projection from it, so Spark generates many small methods instead.
_CODEGEN_BARRIER_ZERO = "transform(array(0D), _zero -> _zero)[0]"

DEFAULT_BOOSTING_PARAMS = BoostingParams()


def fit_challenger(
    train: DataFrame,
    dataset: Dataset,
    settings: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> PipelineModel:
    """Fit boosted trees on the cleaned, unbinned features, using balanced class weights.

    Returns a standard MLlib model that includes null imputation, so any job can load it and apply
    it to cleaned data. The model depends on the data and settings, not on the cluster. The first
    tree has full weight, and the learning rate applies to the rest.
    """
    imputed_cols = {
        f"_filled_{position}": name
        for position, name in enumerate(dataset.feature_names)
    }
    imputer = _add_columns_transformer(
        {
            alias: f"coalesce(`{name}`, {_MISSING_SENTINEL})"
            for alias, name in imputed_cols.items()
        }
    )
    trees = fit_boosted_trees(
        imputer.transform(train),
        dataset.key,
        dataset.label,
        list(imputed_cols),
        settings,
    )

    log_odds = _balanced_sum_sql(
        [
            _CODEGEN_BARRIER_ZERO,
            *(_tree_to_sql(tree, list(imputed_cols)) for tree in trees),
        ]
    )
    probability_exprs = {
        "_good": "1 / (1 + exp(_log_odds))",
        "_bad": "1 / (1 + exp(-_log_odds))",
    }
    assembler = VectorAssembler(
        inputCols=list(probability_exprs), outputCol="probability"
    )
    return PipelineModel(
        [
            imputer,
            _add_columns_transformer({"_log_odds": log_odds}),
            _add_columns_transformer(probability_exprs),
            assembler,
        ]
    )


def apply_challenger(cleaned_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``challenger_pd``. Class weighting inflates it, so use it for ranking only."""
    probability = vector_to_array("probability")[1]
    return model.transform(cleaned_df).select(
        *cleaned_df.columns, probability.alias("challenger_pd")
    )


def _add_columns_transformer(columns: dict[str, str]) -> SQLTransformer:
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, since a long chain of additions would nest too deeply."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )


def _tree_to_sql(
    tree: Tree, columns: Sequence[str], level: int = 0, node: int = 0
) -> str:
    """Build the SQL expression for the log-odds contribution of the subtree rooted at ``node``."""
    if level == len(tree.levels):
        return f"{float(tree.leaves[node])!r}D"
    left = _tree_to_sql(tree, columns, level + 1, 2 * node)
    if (split := tree.levels[level][node]) is None:
        return left
    right = _tree_to_sql(tree, columns, level + 1, 2 * node + 1)
    return f"if({columns[split.position]} <= {split.cut!r}D, {left}, {right})"
