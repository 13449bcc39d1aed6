"""Monthly summary table, used to profile historical data without rescanning the source rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskcard.functions.numbers import month_start
from riskcard.operators.cleaning import parse_numeric_columns
from riskcard.operators.frames import create_local_df
from riskcard.operators.summaries import profile_ranges, build_period_summaries
from riskcard.sources.folder import Folder

TABLE = "summaries"
_SCHEMA = (
    "month date, feature string, non_null_count long, missing_count long, min_value double, "
    "max_value double, total double, rank_sketch binary, distinct_sketch binary, edition int"
)


@dataclass(frozen=True)
class SummaryStore:
    """A Parquet table of summaries, partitioned by month, with one row per feature.

    Updates are append-only and increment ``edition``. Reads use each month's latest edition.
    """

    folder: Folder

    def update(self, df: DataFrame, columns: Sequence[str], date_col: str) -> None:
        """Add or fully replace the summaries of the months in ``df``, leaving others unchanged.

        Null, NaN and non-numeric strings count as missing. Rows with a null date are ignored.
        """
        parsed_df = parse_numeric_columns(df.where(F.isnotnull(date_col)), columns)
        summaries = build_period_summaries(
            parsed_df.withColumn("_month", month_start(date_col)), columns, "_month"
        )
        (latest_edition,) = (
            self.folder.read_table_so_far(TABLE, _SCHEMA).agg(F.max("edition")).first()
        )
        versioned_df = summaries.withColumn("edition", F.lit((latest_edition or 0) + 1))
        partitioned_df = versioned_df.withColumnRenamed("_month", "month").repartition(
            "month"
        )
        self.folder.append_table(TABLE, partitioned_df, ["month"])

    def profile(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """Profile each feature over the months starting between ``first`` and ``last``, inclusive.

        By default, all months are included.
        """
        range_df = create_local_df(
            self.folder.spark, [(first, last)], "first_day date, last_day date"
        )
        return profile_ranges(self._read(), range_df, "month")

    def rolling_profiles(self, window_sizes: Mapping[str, int | None]) -> DataFrame:
        """Profile each feature over rolling windows ending in each month.

        ``window_sizes`` maps a name to a number of calendar months, or to None for all history.
        """
        summaries, month = self._read(), F.col("month")
        window_bounds = [
            F.struct(
                F.lit(name).alias("span"),
                F.add_months(month, 1 - F.lit(n_months).cast("int")).alias("first_day"),
                month.alias("last_day"),
            )
            for name, n_months in window_sizes.items()
        ]
        months = summaries.select(month).distinct()
        ranges = months.select(
            month.alias("month_start"), F.inline(F.array(*window_bounds))
        )
        return profile_ranges(summaries, ranges, "month")

    def _read(self) -> DataFrame:
        stored_df = self.folder.read_table_so_far(TABLE, _SCHEMA)
        latest_edition = F.max("edition").over(Window.partitionBy("month"))
        return stored_df.withColumn("latest", latest_edition).where(
            F.col("edition") == F.col("latest")
        )
