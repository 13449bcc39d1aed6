"""Reference SQL for the output of the scoring streams once all input is processed."""

from riskcard.plans.explanation_sql import top_reasons
from riskcard.plans.lender_sql import (
    APPLICATION_SCORES,
    FORM_VALUES,
    band,
    encoded,
    scored,
)

_FORM_KEYS = "application_id, revision"

STREAM_SCORE_APPLICANTS = f"""
SELECT {_FORM_KEYS}, pd, score, {band()} AS risk_band, feature AS top_reason
FROM {scored(FORM_VALUES, _FORM_KEYS)} LEFT JOIN (
    FROM {top_reasons(encoded(FORM_VALUES), _FORM_KEYS, "coefficient * woe")} WHERE reason_rank = 1
) USING ({_FORM_KEYS})
"""

STREAM_LATEST_SCORES = f"""
SELECT {_FORM_KEYS}, partner_id, pd, score, {band()} AS risk_band FROM {APPLICATION_SCORES}
"""
