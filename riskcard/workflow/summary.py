"""Combine a project's reports into a single document for model approval."""

from collections.abc import Iterable

import pandas as pd

from riskcard.sources.folder import Folder

SUMMARY_FILE = "summary.md"

# Section headings in display order, each mapped to its report.
SECTIONS = {
    "Holdout performance": "validate/metrics",
    "Bootstrap 95% intervals": "validate/intervals",
    "Champion and challenger": "challenge/comparison",
    "Data quality findings": "profile/quality_findings",
    "Raw columns": "profile/column_profile",
    "Sentinel codes": "profile/sentinel_counts",
    "Information Value": "bin/iv_ranking",
    "Feature selection": "fit/selection_log",
    "Coefficients": "fit/coefficients",
    "Collinearity": "fit/collinearity",
    "Points": "scale/points",
    "Scores by sample": "scale/score_summary",
    "Rank ordering": "validate/rank_ordering",
    "Calibration by decile": "validate/calibration",
    "Platt scaling": "calibrate/comparison",
    "Stability between the samples": "validate/stability",
    "Bins of the selected features": "diagnose/bin_diagnostics",
    "Feature importance": "explain/importance",
    "Example reason codes": "explain/example_reasons",
}


def write_summary(project_folder: Folder) -> None:
    """Write a completed project's saved reports as Markdown, without recomputing them."""
    lines = ["# Scorecard summary"]
    for heading, report_name in SECTIONS.items():
        report = project_folder.read_report(report_name)
        lines += [
            "",
            f"## {heading}",
            "",
            _row(report.columns),
            _row("---" for _ in report),
        ]
        lines += map(_row, report.itertuples(index=False))
    project_folder.write_text(SUMMARY_FILE, "\n".join(lines) + "\n")


def _row(values: Iterable) -> str:
    return f"| {' | '.join(map(_cell, values))} |"


def _cell(value) -> str:
    if pd.isna(value):
        return ""
    return (
        f"{value:.6g}" if isinstance(value, float) else str(value).replace("|", r"\|")
    )
