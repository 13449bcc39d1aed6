"""Save fitted parameters as JSON documents, and load scorecards from JSON or registry tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, fields

from riskcard.cluster import collect_bounded, run_concurrently
from riskcard.errors import MissingInputError
from riskcard.operators.stability import Baseline, Distribution
from riskcard.scorecard import Binner, Scaling, Scorecard
from riskcard.sources.folder import Folder
from riskcard.spec import Feature

CAPS_FILE = "caps.json"
BINS_FILE = "bins.json"
MODEL_FILE = "model.json"
BASELINE_FILE = "baseline.json"

MODELS_SCHEMA = "model_name string, intercept double, base_score double, base_odds double, pdo double"
BINNERS_SCHEMA = (
    "model_name string, feature string, upper_cap double, coefficient double, "
    "splits array<double>, woes array<double>, goods array<long>, bads array<long>, "
    "missing_woe double, missing_goods long, missing_bads long"
)


def save_binners(folder: Folder, binners: Mapping[str, Binner]) -> None:
    """Write each feature's splits, Weight of Evidence and development sample counts."""
    folder.write_json(
        BINS_FILE, {name: asdict(binner) for name, binner in binners.items()}
    )


def load_binners(folder: Folder) -> dict[str, Binner]:
    """Load the binners written by ``save_binners``."""
    return {
        name: build_dataclass(Binner, values)
        for name, values in folder.read_json(BINS_FILE).items()
    }


def serialize_scorecard(scorecard: Scorecard) -> dict[str, dict]:
    """Serialize a scorecard, including its cleaning rules, to JSON documents keyed by file name."""
    return {
        CAPS_FILE: dict(scorecard.caps),
        BINS_FILE: {name: asdict(binner) for name, binner in scorecard.binners.items()},
        MODEL_FILE: {
            "features": [asdict(feature) for feature in scorecard.features],
            "intercept": scorecard.intercept,
            "coefficients": dict(scorecard.coefficients),
            "scaling": asdict(scorecard.scaling),
        },
    }


def deserialize_scorecard(documents: Mapping[str, dict]) -> Scorecard:
    """Rebuild a scorecard from the output of ``serialize_scorecard``."""
    model = documents[MODEL_FILE]
    return Scorecard(
        features=tuple(
            build_dataclass(Feature, values) for values in model["features"]
        ),
        caps=documents[CAPS_FILE],
        binners={
            name: build_dataclass(Binner, values)
            for name, values in documents[BINS_FILE].items()
        },
        coefficients=model["coefficients"],
        intercept=model["intercept"],
        scaling=build_dataclass(Scaling, model["scaling"]),
    )


def save_bundle(folder: Folder, scorecard: Scorecard) -> None:
    """Write a scorecard as a bundle of JSON files that other jobs can load for scoring."""
    for name, document in serialize_scorecard(scorecard).items():
        folder.write_json(name, document)


def load_bundle(folder: Folder) -> Scorecard:
    """Load a scorecard written by ``save_bundle``, raising an error that lists any missing files."""
    folder.require(
        CAPS_FILE, BINS_FILE, MODEL_FILE, what="pieces of the scoring bundle"
    )
    return deserialize_scorecard(
        {name: folder.read_json(name) for name in (CAPS_FILE, BINS_FILE, MODEL_FILE)}
    )


def load_registry(
    folder: Folder, models_table: str, binners_table: str, features: Sequence[Feature]
) -> dict[str, Scorecard]:
    """Load scorecards from a models table and a binners table (one row per model and feature)."""
    folder.require(models_table, binners_table, what="tables of the stored models")
    model_rows, binner_rows = run_concurrently(
        folder.spark,
        lambda: collect_bounded(
            folder.read_table(models_table, MODELS_SCHEMA), "stored models"
        ),
        lambda: collect_bounded(
            folder.read_table(binners_table, BINNERS_SCHEMA), "stored binners"
        ),
    )
    if not model_rows:
        raise MissingInputError(f"There is no model in {folder.path_of(models_table)}")
    scorecards = {}
    for model in sorted(model_rows):
        rows_by_feature = {
            row.feature: row
            for row in binner_rows
            if row.model_name == model.model_name
        }
        if missing_features := [
            feature.name for feature in features if feature.name not in rows_by_feature
        ]:
            raise MissingInputError(
                f"Model {model.model_name} has no bins for {', '.join(missing_features)}"
            )
        rows = [rows_by_feature[feature.name] for feature in features]
        scorecards[model.model_name] = Scorecard(
            features=tuple(features),
            caps={
                row.feature: row.upper_cap for row in rows if row.upper_cap is not None
            },
            binners={row.feature: build_dataclass(Binner, row) for row in rows},
            coefficients={
                r.feature: r.coefficient for r in rows if r.coefficient is not None
            },
            intercept=model.intercept,
            scaling=build_dataclass(Scaling, model),
        )
    return scorecards


def load_or_fit_baseline(folder: Folder, fit_fn: Callable[[], Baseline]) -> Baseline:
    """Load the stability baseline, fitting and saving it on first use so later runs reuse its bins."""
    if folder.read_json_if_whole(BASELINE_FILE) is None:
        documents = {
            name: asdict(distribution) | {"counts": list(distribution.counts.items())}
            for name, distribution in fit_fn().items()
        }
        folder.write_json(BASELINE_FILE, documents)
    return {
        name: build_dataclass(Distribution, values | {"counts": dict(values["counts"])})
        for name, values in folder.read_json(BASELINE_FILE).items()
    }


def build_dataclass(cls: type, record):
    """Build a dataclass instance from a dict or Row with its fields, converting lists to tuples."""
    values = (record[field.name] for field in fields(cls))
    return cls(
        *(tuple(value) if isinstance(value, list) else value for value in values)
    )
