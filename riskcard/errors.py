"""Exceptions that describe problems with a job's input and how to fix them."""


class RiskcardError(Exception):
    """Base class for all riskcard exceptions."""


class MissingInputError(RiskcardError):
    """A required path, column, sample, model or upstream stage is missing."""


class InvalidInputError(RiskcardError):
    """An input is present but invalid, such as a label other than 0 or 1."""


class FitError(RiskcardError):
    """A model has no unique, finite fit on the given data."""


class NoFeaturesSelectedError(FitError):
    """Feature selection removed every feature. ``decisions`` holds the removal log."""

    def __init__(self, decisions):
        self.decisions = tuple(decisions)
        log = "; ".join(
            f"{entry.feature}: {entry.decision}" for entry in self.decisions
        )
        super().__init__(f"No feature survived selection. Removal log: {log}")
