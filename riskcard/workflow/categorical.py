"""Scorecards with categorical candidate features, such as loan purpose."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint, run_concurrently
from riskcard.functions.lookups import lookup
from riskcard.operators import cleaning
from riskcard.operators.evidence import collect_binners
from riskcard.operators.frames import require_columns
from riskcard.operators.level_groups import (
    UNSEEN_GROUP,
    assign_groups,
    group_column,
    group_levels,
    compute_group_woe,
)
from riskcard.operators.points import points_table
from riskcard.operators.scoring import encode, score, woe_column
from riskcard.scorecard import Scorecard
from riskcard.sources.bundles import load_bundle
from riskcard.sources.folder import Folder
from riskcard.spec import Dataset
from riskcard.workflow.development import (
    BUNDLE,
    write_champion_artifacts,
    fit_bins,
    fit_champion,
)
from riskcard.workflow.policy import STANDARD_POLICY, Policy

LEVELS, FIELDS = "levels", "text_fields.json"


@dataclass(frozen=True)
class MixedScorecard:
    """A scorecard over numeric and grouped categorical features, with its level-to-group mapping."""

    card: Scorecard
    fields: Sequence[str]
    levels: DataFrame

    @classmethod
    def load(cls, bundle: Folder) -> "MixedScorecard":
        """Load a scorecard saved by ``develop_with_categoricals``."""
        bundle.require(FIELDS, LEVELS, what="pieces of the scoring bundle")
        return cls(
            load_bundle(bundle), bundle.read_json(FIELDS), bundle.read_table(LEVELS)
        )

    def score(self, raw_df: DataFrame) -> DataFrame:
        """Score raw rows like ``scoring.score``. Levels unseen in development get a neutral WoE."""
        require_columns(raw_df, self.fields)
        woe_renames = {
            woe_column(group_column(name)): woe_column(name) for name in self.fields
        }
        grouped_df = assign_groups(raw_df, self.levels, self.fields)
        return score(grouped_df, self.card).withColumnsRenamed(woe_renames)

    def points(self) -> DataFrame:
        """Return the points table, with each categorical group expanded to one row per ``level``."""
        categorical_name = lookup(
            {group_column(name): name for name in self.fields}, "feature"
        )
        bin_label = (
            F.when(categorical_name.isNull() | F.col("is_missing"), F.col("bin_label"))
            .when(F.col("bin_order") == UNSEEN_GROUP, "Unseen")
            .otherwise(F.format_string("Group %d", "bin_order"))
        )
        bounds = {
            name: F.when(categorical_name.isNull(), F.col(name))
            for name in ("lower_bound", "upper_bound")
        }
        points_df = points_table(self.levels.sparkSession, self.card).withColumns(
            {
                "feature": F.coalesce(categorical_name, "feature"),
                "bin_label": bin_label,
                **bounds,
            }
        )
        return points_df.join(
            self.levels.drop("goods", "bads"), ["feature", "bin_order"], "left"
        )


def develop_with_categoricals(
    train: DataFrame,
    dataset: Dataset,
    categorical_cols: Sequence[str],
    out: Folder,
    policy: Policy = STANDARD_POLICY,
) -> MixedScorecard:
    """Cap and bin numeric features, group categorical levels, and select among all features.

    Writes the bundle, the standard model reports, the points table and ``level_groups``, which
    lists each level's counts alongside its group's. Returns the scorecard reloaded from the bundle.
    """
    bundle = out / BUNDLE
    caps = cleaning.fit_caps(train, dataset.capped_names, policy.cap_level)
    train = cleaning.apply_caps(train, caps)
    binners, levels = run_concurrently(
        out.spark,
        lambda: collect_binners(fit_bins(train, dataset, policy)),
        lambda: bundle.create_table(
            LEVELS, group_levels(train, categorical_cols, dataset.label, policy.bins)
        ),
    )
    groups = checkpoint(compute_group_woe(levels, categorical_cols))
    binners |= {
        group_column(name): binner for name, binner in collect_binners(groups).items()
    }
    candidates = Dataset.of(
        dataset.key,
        dataset.label,
        [*dataset.features, *map(group_column, categorical_cols)],
    )
    encoded = encode(assign_groups(train, levels, categorical_cols), binners)
    write_champion_artifacts(
        fit_champion(encoded, candidates, caps, binners, policy), out
    )
    bundle.write_json(FIELDS, list(categorical_cols))

    mixed_card = MixedScorecard.load(bundle)
    group_totals = groups.withColumnsRenamed(
        {"goods": "group_goods", "bads": "group_bads"}
    )
    group_totals = group_totals.select(
        "feature", "bin_order", "group_goods", "group_bads", "woe", "iv"
    )
    level_report = levels.join(F.broadcast(group_totals), ["feature", "bin_order"])
    run_concurrently(
        out.spark,
        lambda: out.create_table("level_groups", level_report),
        lambda: out.create_table("points", mixed_card.points()),
    )
    return mixed_card
