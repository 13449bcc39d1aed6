"""Specification of a modelling table: column roles and cleaning rules."""

from collections.abc import Iterable
from dataclasses import dataclass

from riskcard.errors import InvalidInputError

SEED = 42

SAMPLE = "sample_name"
TRAIN = "train"
TEST = "test"

RESULT_COLUMNS = (SAMPLE, "log_odds", "pd", "score", "risk_band")
TRENDS = ("ascending", "descending", "peak", "valley", "auto")


@dataclass(frozen=True)
class Feature:
    """A numeric predictor.

    Attributes:
        name: The column name.
        trend: The required bad rate trend as the value rises; ``auto`` infers it from the data.
        display_label: The label used in reason codes and reports.
        sentinels: Values that encode "unknown" and are treated as missing.
        must_be_positive: Whether values of zero or less are invalid. Such rows are dropped in
            development. Scoring cannot drop applicants, so it treats the value as missing.
        capped: Whether to cap the feature's long right tail at a high train quantile.
    """

    name: str
    trend: str = "auto"
    display_label: str | None = None
    sentinels: tuple[int, ...] = ()
    must_be_positive: bool = False
    capped: bool = False

    def __post_init__(self):
        if self.trend not in TRENDS:
            raise InvalidInputError(
                f"Trend {self.trend!r} of {self.name} is not one of {TRENDS}"
            )

    @property
    def characteristic(self) -> str:
        """The display label, falling back to the column name."""
        return self.name if self.display_label is None else self.display_label


@dataclass(frozen=True)
class Dataset:
    """A table with a unique key, a label (1 is bad, 0 is good) and numeric features.

    Feature order is the tiebreaker wherever features are ranked. The key is optional for fitting.
    """

    key: str | None
    label: str
    features: tuple[Feature, ...]

    def __post_init__(self):
        names = [name for name in (self.key, self.label, *self.feature_names) if name]
        invalid_names = {
            n for n in names if n in RESULT_COLUMNS or "." in n or names.count(n) > 1
        }
        if invalid_names:
            raise InvalidInputError(
                f"Rename {', '.join(sorted(invalid_names))}: a column may not have two roles, a dot in "
                f"its name, or the name of a result ({', '.join(RESULT_COLUMNS)})"
            )

    @classmethod
    def of(
        cls, key: str | None, label: str, features: Iterable[str | Feature]
    ) -> "Dataset":
        """Create a dataset. Features given as strings have no cleaning rules or fixed trend."""
        return cls(
            key, label, tuple(Feature(f) if isinstance(f, str) else f for f in features)
        )

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def capped_names(self) -> list[str]:
        return [feature.name for feature in self.features if feature.capped]
