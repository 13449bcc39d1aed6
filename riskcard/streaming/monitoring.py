"""Monthly monitoring tables, updated incrementally from the feeds.

Each batch records its deltas to the monthly totals under its batch id, so replays are idempotent.
The affected months are then recomputed from the stored deltas rather than from the source rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcard.functions.divergence import SIGNIFICANT_PSI
from riskcard.functions.risk import risk_band
from riskcard.operators import stability
from riskcard.operators.frames import collect_distinct_values
from riskcard.operators.stability import Baseline, Distribution
from riskcard.plans.lender import (
    APPLICATION_ID_COL,
    DECISIONS_SCHEMA,
    FORMS_SCHEMA,
    LABEL,
    MONTH_COL,
    OUTCOMES_SCHEMA,
    LenderTables,
    account_events,
    account_states,
    clean_forms,
    add_decision_month,
)
from riskcard.sources.bundles import load_or_fit_baseline
from riskcard.sources.folder import Folder
from riskcard.sources.keyed_table import KeyedTable
from riskcard.streaming.feeds import (
    BATCH_COLUMN,
    DeduplicatedTable,
    KeyedChangelog,
    read_feed,
    run_stream,
)
from riskcard.streaming.scoring import FORM_KEYS

MONTHLY = "monthly"

_STABILITY_SCHEMA = (
    "month_start date, variable string, n_rows long, missing_share double, psi double, "
    "alert boolean"
)
_CALIBRATION_SCHEMA = (
    "month_start date, risk_band string, n_rows long, bads long, mean_pd double, "
    "observed_bad_rate double"
)


def stream_score_psi(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each month's score stability as decisions arrive, and flag significant shifts."""
    lender = LenderTables(spark, data_dir)
    out = Folder.for_output(spark, out_dir, "stream_score_psi")
    baseline = load_or_fit_baseline(out, lender.score_baseline)
    decisions = add_decision_month(
        read_feed(lender.folder, "decisions.parquet", DECISIONS_SCHEMA)
    )
    monthly_psi = _track_stability(
        decisions, [APPLICATION_ID_COL], baseline, out, every
    )
    return monthly_psi.select(MONTH_COL, "n_rows", "psi", "alert")


def stream_bin_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the drift of incoming forms from the development counts in the scorecard's bins."""
    lender = LenderTables(spark, data_dir)
    out = Folder.for_output(spark, out_dir, "stream_bin_drift")
    card = lender.scorecard()
    bin_distributions = {
        name: Distribution.of_feature(card, name) for name in card.selected_names
    }
    baseline = load_or_fit_baseline(out, lambda: bin_distributions)
    forms = clean_forms(
        read_feed(lender.folder, "applicant_forms.parquet", FORMS_SCHEMA)
    )
    monthly_psi = _track_stability(forms, FORM_KEYS, baseline, out, every)
    return monthly_psi.withColumnRenamed("variable", "feature").drop("alert")


def stream_calibration_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track predicted against observed default rates by month and risk band.

    The decision and outcome feeds share one changelog, so records are matched however late either
    side arrives. A stream-stream join could not retract a match when a correction arrives.
    """
    lender = LenderTables(spark, data_dir)
    out = Folder.for_output(spark, out_dir, "stream_calibration_drift")
    decisions = read_feed(lender.folder, "decisions.parquet", DECISIONS_SCHEMA)
    outcomes = read_feed(lender.folder, "outcomes.parquet", OUTCOMES_SCHEMA)
    changelog = KeyedChangelog(out / "journal", APPLICATION_ID_COL, account_states)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        before_df, after_df = changelog.record(events, batch_id)
        deltas = _record_batch_deltas(
            _compute_band_deltas(before_df, after_df), ["risk_band"], batch_id, out
        )
        metrics = deltas.groupBy(MONTH_COL, "risk_band").agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("bads").alias("bads"),
            (F.sum("pd") / F.sum("n_rows")).alias("mean_pd"),
            (F.sum("bads") / F.sum("n_rows")).alias("observed_bad_rate"),
        )
        out.replace_partitions(MONTHLY, metrics, MONTH_COL)

    run_stream(account_events(decisions, outcomes), process_batch, out, every)
    return out.read_table_so_far(MONTHLY, _CALIBRATION_SCHEMA)


def _track_stability(
    stream: DataFrame,
    keys: Sequence[str],
    baseline: Baseline,
    out: Folder,
    every: str | None,
) -> DataFrame:
    """Maintain the monthly PSI of each baseline variable, deduplicating rows by key."""
    dedup_table = DeduplicatedTable(out, "arrivals", keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = stability.count_baseline_bins(
            dedup_table.add(batch_df, batch_id), baseline, [MONTH_COL]
        )
        counts = _record_batch_deltas(batch_counts, ["variable", "bin"], batch_id, out)
        psi_df = stability.aggregate_psi(
            stability.compare_to_baseline(counts, baseline, [MONTH_COL]), [MONTH_COL]
        )
        flagged_df = psi_df.withColumn("alert", F.col("psi") >= SIGNIFICANT_PSI)
        out.replace_partitions(MONTHLY, flagged_df, MONTH_COL)

    binned_stream = stability.assign_baseline_bins(stream, baseline).select(
        *keys, MONTH_COL, *baseline
    )
    run_stream(binned_stream, process_batch, out, every)
    return out.read_table_so_far(MONTHLY, _STABILITY_SCHEMA)


def _record_batch_deltas(
    deltas: DataFrame, keys: Sequence[str], batch_id: int, out: Folder
) -> DataFrame:
    """Upsert a batch's deltas per month and key, and return all deltas for the affected months."""
    deltas = deltas.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
    table = KeyedTable(
        out / "changes",
        deltas.schema,
        resolve=lambda df: df.dropDuplicates([BATCH_COLUMN, MONTH_COL, *keys]),
        cluster_by=[MONTH_COL],
    )
    affected_months = collect_distinct_values(table.upsert(deltas), MONTH_COL)
    return table.read(F.col(MONTH_COL).isin(affected_months))


def _compute_band_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compute the change in totals per month and band from matched or corrected applications."""
    sign = F.col("sign")
    return (
        after_df.withColumn("sign", F.lit(1))
        .unionByName(before_df.withColumn("sign", F.lit(-1)))
        .dropna()
        .groupBy(MONTH_COL, risk_band().alias("risk_band"))
        .agg(
            F.sum(sign).alias("n_rows"),
            F.sum(sign * F.col(LABEL)).alias("bads"),
            F.sum(sign * F.col("pd")).alias("pd"),
        )
    )
