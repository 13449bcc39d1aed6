"""Bucketing of numeric columns with many cut points."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assign_buckets(df: DataFrame, cuts: Mapping[str, Sequence[float]]) -> DataFrame:
    """Replace each column in ``cuts`` with its bucket index: the number of cuts <= the value.

    Nulls are preserved. Uses binary search, so the generated code stays small enough to compile
    regardless of the number of cuts.
    """
    input_cols = [name for name in cuts if cuts[name]]
    output_cols = {
        name: f"_bucket_{position}" for position, name in enumerate(input_cols)
    }
    if input_cols:
        bucketizer = Bucketizer(
            splitsArray=[
                [-math.inf, *(c + 0.0 for c in cuts[name]), math.inf]
                for name in output_cols
            ],
            inputCols=input_cols,
            outputCols=list(output_cols.values()),
        )
        # Adding zero normalises -0.0 to 0.0, which the search would otherwise treat as distinct.
        df = bucketizer.transform(
            df.withColumns({name: F.col(name) + 0.0 for name in output_cols})
        )
    buckets = {
        name: (
            F.col(output_cols[name]).cast("int")
            if name in output_cols
            else F.when(F.isnotnull(name), 0)
        )
        for name in cuts
    }
    return df.withColumns(buckets).drop(*output_cols.values())
