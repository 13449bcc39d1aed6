"""End-to-end scorecard pipeline, from raw data to the published card, in resumable stages."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcard.cluster import run_concurrently
from riskcard.errors import InvalidInputError, MissingInputError
from riskcard.operators.frames import create_local_df, require_columns
from riskcard.operators.scoring import encode
from riskcard.operators.splitting import sample
from riskcard.scorecard import Scorecard
from riskcard.sources.bundles import load_binners, load_bundle
from riskcard.sources.extracts import ExtractColumns, get_accepted_rows
from riskcard.sources.folder import Folder
from riskcard.spec import TEST, TRAIN, Dataset
from riskcard.workflow import development, ingestion, publishing, review, summary
from riskcard.workflow.policy import STANDARD_POLICY, Policy

logger = logging.getLogger(__name__)

# Stages in topological order, each mapped to the upstream stages whose outputs it reads.
STAGES = {
    "ingest": (),
    "profile": ("ingest",),
    "prepare": ("ingest",),
    "bin": ("prepare",),
    "fit": ("prepare", "bin"),
    "scale": ("prepare", "fit"),
    "validate": ("fit", "scale"),
    "calibrate": ("scale",),
    "diagnose": ("prepare", "fit"),
    "explain": ("fit", "scale"),
    "challenge": ("scale",),
    "export": ("fit",),
}

_STAGE_MARKER_FILE = "_stage.json"
_HELD_OUT = "_held_out"


class StageResult(NamedTuple):
    """A stage's row count and test AUC, where applicable."""

    n_rows: int | None = None
    test_auc: float | None = None


@dataclass(frozen=True)
class Project:
    """A pipeline whose stages persist their outputs, so that each can run independently.

    A completed stage writes a marker file with its settings and the run IDs of its upstream stages.
    It counts as complete only while those still match. Changing the policy or dataset therefore
    invalidates the affected stages, and rerunning a stage invalidates its downstream stages.

    Attributes:
        source: The raw table, or the text lines of extract files.
        dataset: The key, label and features. For extracts, the key is file name plus line number.
        folder: The root folder for stage outputs.
        columns: The columns to parse from the extracts; None if the source is already a table.
        quality_rules: Named conditions to count in the data-quality findings.
        policy: Development settings for the scorecard and its challenger.
        holdout: A condition selecting the test rows of a source table, such as the most recent;
            None uses a random split.
    """

    source: DataFrame
    dataset: Dataset
    folder: Folder
    columns: ExtractColumns | None = None
    quality_rules: Mapping[str, Column] = field(default_factory=dict)
    policy: Policy = STANDARD_POLICY
    holdout: Column | None = None

    def __post_init__(self):
        if self.holdout is not None and self.columns is not None:
            raise InvalidInputError(
                "A holdout condition needs a table as the source, not extracts"
            )

    def run_all(self) -> DataFrame:
        """Run the pending stages, write the summary and return the ``progress``.

        Independent stages run concurrently. If the source has changed since ingestion, which takes
        one scan to detect, all stages are rerun.
        """
        completed = self._finished()
        if (
            "ingest" in completed
            and completed["ingest"]["source"] != self._source_fingerprint()
        ):
            logger.info("The source has changed since it was ingested")
            completed = {}
        while pending := [stage for stage in STAGES if stage not in completed]:
            ready = [
                stage for stage in pending if completed.keys() >= set(STAGES[stage])
            ]
            run_concurrently(
                self.folder.spark,
                *[partial(self._run, name, completed) for name in ready],
            )
            completed = self._finished()
        summary.write_summary(self.folder)
        return self.progress()

    def run(self, stage: str) -> None:
        """Run one stage from saved inputs, whether or not it has run before."""
        if stage not in STAGES:
            raise InvalidInputError(
                f"Unknown stage {stage!r}; choose from {', '.join(STAGES)}"
            )
        completed = self._finished()
        first_runnable = stage
        while pending := [
            name for name in STAGES[first_runnable] if name not in completed
        ]:
            first_runnable = pending[0]
        if first_runnable != stage:
            raise MissingInputError(
                f"Stage {stage} lacks its inputs: run stage {first_runnable} first"
            )
        self._run(stage, completed)

    def progress(self) -> DataFrame:
        """Return one row per completed stage, with its ``StageResult``."""
        completed = self._finished()
        rows = [
            (order, stage, completed[stage]["n_rows"], completed[stage]["test_auc"])
            for order, stage in enumerate(STAGES, start=1)
            if stage in completed
        ]
        schema = "stage_order int, stage string, n_rows long, test_auc double"
        return create_local_df(self.folder.spark, rows, schema)

    def _run(self, stage: str, completed: Mapping[str, dict]) -> None:
        logger.info("Running stage %s", stage)
        out = self.folder / stage
        out.write_json(_STAGE_MARKER_FILE, {"finished": False})
        marker = {
            "finished": True,
            "run": uuid.uuid4().hex,
            "basis": self._basis(stage, completed),
        }
        if stage == "ingest":
            marker["source"] = self._source_fingerprint()
        result = getattr(self, f"_{stage}")(out)
        out.write_json(_STAGE_MARKER_FILE, marker | result._asdict())

    def _finished(self) -> dict[str, dict]:
        """Return the markers of the stages that are complete and up to date."""
        completed = {}
        for stage in STAGES:
            marker = (self.folder / stage).read_json_if_whole(_STAGE_MARKER_FILE) or {}
            if marker.get("basis") == self._basis(stage, completed):
                completed[stage] = marker
        return completed

    def _basis(self, stage: str, completed: Mapping[str, dict]) -> dict:
        """Return a stage's cache key: upstream run IDs and the settings it is the first to use."""
        dataset, policy = self.dataset, self.policy
        settings = {
            "ingest": (self.columns, dataset.key, dataset.label, dataset.feature_names),
            "profile": (dataset, dict(self.quality_rules)),
            "prepare": (dataset, policy.seed, policy.test_share, policy.cap_level),
            "bin": policy.bins,
            "fit": (policy.min_iv, policy.scaling),
            "challenge": policy.boosting,
        }
        upstream_run_ids = [
            completed.get(name, {}).get("run") for name in STAGES[stage]
        ]
        return {"inputs": upstream_run_ids, "settings": repr(settings.get(stage))}

    def _needed_source(self) -> DataFrame:
        required_cols = [
            self.dataset.key,
            self.dataset.label,
            *self.dataset.feature_names,
        ]
        required_cols = (
            required_cols
            if self.columns is None
            else ["file_name", "line_no", "line_text"]
        )
        require_columns(self.source, required_cols)
        holdout_cols = [] if self.holdout is None else [self.holdout.alias(_HELD_OUT)]
        return self.source.select(*required_cols, *holdout_cols)

    def _source_fingerprint(self) -> list[int | None]:
        """Return the row count and a checksum that is independent of row order and partitioning.

        Assumes that rows are unique, since duplicates would cancel out in the XOR.
        """
        source_df = self._needed_source()
        row_hash = F.xxhash64(*source_df.columns, *map(F.isnull, source_df.columns))
        return list(source_df.agg(F.count("*"), F.bit_xor(row_hash)).first())

    def _ingest(self, out: Folder) -> StageResult:
        if self.columns is None:
            return StageResult(
                out.write_table(ingestion.LOADED, self._needed_source()).count()
            )
        n_accepted = ingestion.ingest(self._needed_source(), self.columns, out).count()
        if not n_accepted:
            raise InvalidInputError(
                f"No row was accepted; see {out.path_of(ingestion.LOADED)}"
            )
        return StageResult(n_accepted)

    def _profile(self, out: Folder) -> StageResult:
        raw_df = self._raw()
        ingestion.profile(
            raw_df, self.dataset, self.quality_rules, self.dataset.capped_names, out
        )
        return StageResult(raw_df.count())

    def _prepare(self, out: Folder) -> StageResult:
        holdout = None if self.holdout is None else F.col(_HELD_OUT)
        samples, _ = development.prepare(
            self._raw(), self.dataset, out, self.policy, holdout
        )
        return StageResult(samples.count())

    def _bin(self, out: Folder) -> StageResult:
        development.bin_and_encode(self._samples(), self.dataset, out, self.policy)
        return StageResult(out.read_table(development.ENCODED).count())

    def _fit(self, out: Folder) -> StageResult:
        encoded_df = (self.folder / "bin").read_table(development.ENCODED)
        caps = (self.folder / "prepare").read_json(development.CLEANING_FILE)["caps"]
        binners = load_binners(self.folder / "bin")
        train_df = sample(encoded_df, TRAIN)
        champion = development.fit_champion(
            train_df, self.dataset, caps, binners, self.policy
        )
        development.write_champion_artifacts(champion, out)
        fit_stats = development.compute_fit_statistics(
            encoded_df, self.dataset.label, champion.card, out
        )
        return StageResult(fit_stats[TRAIN]["n_rows"], fit_stats[TEST]["auc"])

    def _scale(self, out: Folder) -> StageResult:
        features = self.dataset.feature_names
        scores = development.scale(
            self._samples(), self.dataset, self._card(), out, features
        )
        return StageResult(scores.count())

    def _validate(self, out: Folder) -> StageResult:
        features = self._card().selected_names
        metrics = review.validate(
            self._scores(), self.dataset.label, features, out
        ).first()
        return StageResult(metrics.n_rows, metrics.auc)

    def _calibrate(self, out: Folder) -> StageResult:
        return StageResult(
            review.calibrate(self._scores(), self.dataset.label, out).first().n_rows
        )

    def _diagnose(self, out: Folder) -> StageResult:
        train_df = sample(self._samples(), TRAIN)
        review.diagnose(train_df, self.dataset.label, self._card(), out)
        return StageResult(train_df.count())

    def _explain(self, out: Folder) -> StageResult:
        card, scores = self._card(), self._scores()
        review.explain(encode(scores, card.binners), self.dataset, card, out)
        return StageResult(sample(scores, TEST).count())

    def _challenge(self, out: Folder) -> StageResult:
        _, comparison = review.challenge(
            self._scores(), self.dataset, out, self.policy.boosting
        )
        challenger = comparison.where(F.col("model_name") == "challenger").first()
        return StageResult(challenger.n_rows, challenger.auc)

    def _export(self, out: Folder) -> StageResult:
        publishing.export(self._card(), out)
        return StageResult()

    def _raw(self) -> DataFrame:
        loaded_df = (self.folder / "ingest").read_table(ingestion.LOADED)
        if self.columns is None:
            return loaded_df
        key = F.concat_ws(":", "file_name", "line_no")
        return get_accepted_rows(loaded_df).withColumn(self.dataset.key, key)

    def _samples(self) -> DataFrame:
        return (self.folder / "prepare").read_table(development.SAMPLES)

    def _card(self) -> Scorecard:
        return load_bundle(self.folder / "fit" / development.BUNDLE)

    def _scores(self) -> DataFrame:
        return (self.folder / "scale").read_table(development.SCORES)
