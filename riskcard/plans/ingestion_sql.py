"""Reference SQL for the ingestion jobs."""

from riskcard.plans.lender import FEATURE_NAMES
from riskcard.plans.lender_sql import FEATURE_LIST, number


def _split_fields_sql(quote: str) -> str:
    return rf"""list_transform(
        string_split(line_text, ','),
        lambda field: regexp_replace(trim(field, ' '), '^{quote}(.*){quote}$', '\1'))"""


_TEXT_COLUMNS = ", ".join(
    f"fields[list_position(names, '{n}')] AS {n}_text" for n in FEATURE_NAMES
)
_NUMERIC_COLUMNS = ", ".join(f"{number(f'{n}_text')} AS {n}" for n in FEATURE_NAMES)
_NON_NUMERIC_CASES = " ".join(
    f"WHEN {n} IS NULL AND NOT list_contains(unknown, {n}_text) THEN 'not a number: {n}'"
    for n in FEATURE_NAMES
)

_CSV_HEADERS = f"""(
    SELECT file_name, {_split_fields_sql('"')} AS names FROM source_lines
    WHERE line_no = 1 AND ends_with(file_name, '.csv')
)"""

_CSV_LINES = f"""(
    SELECT file_name, line_no, names, {_split_fields_sql('"')} AS fields, ['', 'NA'] AS unknown,
           'bad' AS label_name, fields[list_position(names, 'bad')] AS label,
           CASE {number("label")} WHEN 0 THEN 0 WHEN 1 THEN 1 END AS bad,
           bad IS NOT NULL OR label IN ('', 'NA') AS label_is_valid
    FROM source_lines JOIN {_CSV_HEADERS} USING (file_name)
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
)"""

_ARFF_LINES = rf"""(
    WITH lines AS (
        SELECT *, min(line_no) FILTER (lower(trim(line_text)) = '@data')
                  OVER (PARTITION BY file_name) AS data_line
        FROM source_lines WHERE ends_with(file_name, '.arff')
    ), headers AS (
        SELECT file_name,
               list(trim(regexp_split_to_array(trim(line_text), '\s+')[2], '''') ORDER BY line_no)
               AS names
        FROM lines WHERE line_no < data_line AND trim(line_text) ILIKE '@attribute%' GROUP BY ALL
    )
    SELECT file_name, line_no, names, {_split_fields_sql("''")} AS fields, ['?'] AS unknown,
           'distress' AS label_name, fields[list_position(names, 'distress')] AS label,
           CASE label WHEN 'No' THEN 0 WHEN 'Yes' THEN 1 END AS bad,
           bad IS NOT NULL AS label_is_valid
    FROM lines JOIN headers USING (file_name)
    WHERE line_no > data_line AND left(trim(line_text, ' '), 1) NOT IN ('', '%')
)"""

PARSED_LINES = f"""(
    SELECT file_name, line_no, bad, {_TEXT_COLUMNS}, {_NUMERIC_COLUMNS},
           list_filter([label_name] || {FEATURE_NAMES}, lambda n: NOT list_contains(names, n))
           AS lacking,
           CASE WHEN len(lacking) > 0 THEN 'missing column: ' || array_to_string(lacking, ', ')
                WHEN len(fields) <> len(names) THEN 'wrong field count'
                WHEN NOT label_is_valid THEN 'invalid label'
                {_NON_NUMERIC_CASES} END AS reason
    FROM ({_CSV_LINES} UNION ALL {_ARFF_LINES})
)"""

_VALID_LINES = f"""
SELECT file_name, line_no, bad, {FEATURE_LIST} FROM {PARSED_LINES} WHERE reason IS NULL
"""

INGEST_CSV = f"{_VALID_LINES} AND ends_with(file_name, '.csv')"

INGEST_ARFF = f"{_VALID_LINES} AND ends_with(file_name, '.arff')"

REJECTION_SUMMARY = f"""
SELECT file_name, reason, count(*) AS n_lines, min(line_no) AS first_line_no,
       n_lines / sum(n_lines) OVER (PARTITION BY file_name) AS share
FROM {PARSED_LINES} GROUP BY file_name, reason QUALIFY reason IS NOT NULL
"""

VALIDATE_TARGET = f"""
SELECT file_name, list_contains(headers.names, 'bad') AS has_target,
       count(*) FILTER (bad = 0) AS goods, count(*) FILTER (bad = 1) AS bads,
       count(*) FILTER (label IN ('', 'NA')) AS null_labels,
       count(*) FILTER (NOT label_is_valid) AS invalid_labels,
       has_target AND invalid_labels = 0 AS passes
FROM {_CSV_HEADERS} headers
LEFT JOIN (FROM {_CSV_LINES} WHERE len(fields) = len(names)) USING (file_name)
GROUP BY file_name, has_target
"""
