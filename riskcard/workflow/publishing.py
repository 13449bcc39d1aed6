"""Export a scorecard for systems that do not run Spark."""

from dataclasses import asdict

from riskcard.cluster import collect_bounded
from riskcard.functions.risk import HIGH_RISK_CUTOFF, LOW_RISK_CUTOFF
from riskcard.operators.points import points_table
from riskcard.scorecard import Scorecard
from riskcard.sources.folder import Folder

PUBLISHED_FILE = "scorecard.json"

_BIN_FIELDS = ("bin_label", "lower_bound", "upper_bound", "woe", "bad_rate", "points")


def export(card: Scorecard, out: Folder) -> None:
    """Write the scorecard as a JSON document from which its scores can be reproduced exactly.

    To score a row, for each feature: set sentinel or invalid values to null, apply the cap, and
    look up the points of the bin with ``lower_bound <= value < upper_bound``, falling back to
    ``missing_points``. The score is the sum of these points.
    """
    bin_rows = collect_bounded(points_table(out.spark, card), "bins")
    non_missing_bins = sorted(
        (row for row in bin_rows if not row.is_missing), key=lambda row: row.bin_order
    )
    features = [
        {
            "name": feature.name,
            "characteristic": feature.characteristic,
            "sentinels": feature.sentinels,
            "must_be_positive": feature.must_be_positive,
            "cap": card.caps.get(feature.name),
            "coefficient": card.coefficients[feature.name],
            "missing_points": card.points(
                feature.name, card.binners[feature.name].missing_woe
            ),
            "bins": [
                {name: row[name] for name in _BIN_FIELDS}
                for row in non_missing_bins
                if row.feature == feature.name
            ],
        }
        for feature in card.selected
    ]
    scaling = asdict(card.scaling) | {
        "factor": card.scaling.factor,
        "offset": card.scaling.offset,
    }
    out.write_json(
        PUBLISHED_FILE,
        {
            "scaling": scaling,
            "intercept": card.intercept,
            "risk_bands": {
                "high_risk_below": HIGH_RISK_CUTOFF,
                "low_risk_from": LOW_RISK_CUTOFF,
            },
            "features": features,
        },
    )
