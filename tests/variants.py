"""Edge-case variants of the lender tables, defined as SQL over the base tables.

All unusual values and malformed lines here are synthetic test data.
"""

from riskcard.plans.lender import FEATURE_NAMES
from tests.support import GROWING_TABLES

_FEATURE_HEADER = ",".join(FEATURE_NAMES)
_ARFF_ATTRIBUTES = [f"@Attribute\t'{name}' real" for name in reversed(FEATURE_NAMES)]
_NEGATIVE_ZERO = "'-0.0'::DOUBLE"
_NINE_CSV_FIELDS = ",1" * 9

EDGE_CASE_EXTRACTS = {
    "header only.csv": [f"bad,{_FEATURE_HEADER}"],
    "no+features.csv": ["bad", "1", "2", "NA", "", "0,1"],
    "zürich 100%.csv": [
        f'unNamed: 7, "bad" ,{_FEATURE_HEADER},note',
        f'1, "1.0" ," 5 "{_NINE_CSV_FIELDS},x',
        f'2,-0,""{_NINE_CSV_FIELDS},',
        f'3,"NA",.5e1{_NINE_CSV_FIELDS},%',
        f'4,1e0," "{_NINE_CSV_FIELDS},x',
        f"5,0,1e999{_NINE_CSV_FIELDS},x",
        f"6,0,NaN{_NINE_CSV_FIELDS},x",
        f"7,0,1d{_NINE_CSV_FIELDS},x",
        f"8,0,\t1{_NINE_CSV_FIELDS},x",
        f"9,0,?{_NINE_CSV_FIELDS},x",
        f"%,0.5,1{_NINE_CSV_FIELDS},x",
        "    ",
        f"10,0,1{_NINE_CSV_FIELDS}",
    ],
    "quoted.arff": [
        "% @data comes later",
        "@relation odd",
        "@attribute note string",
        "@attribute distress {No,Yes}",
        *_ARFF_ATTRIBUTES,
        "@DaTa",
        f"a@b, 'Yes' ,'?'{_NINE_CSV_FIELDS}",
        f"x,No,+2.{_NINE_CSV_FIELDS}",
        f"x,?,1{_NINE_CSV_FIELDS}",
        f"x,' No',1{_NINE_CSV_FIELDS}",
        f'x,"No",1{_NINE_CSV_FIELDS}',
        f"x,No,NA{_NINE_CSV_FIELDS}",
        f"x,No,{_NINE_CSV_FIELDS}",
        "% a remark",
        "@attribute age numeric",
    ],
    "unlabelled.arff": [*_ARFF_ATTRIBUTES, "@data", f"1{_NINE_CSV_FIELDS}"],
}


def _build_line_values_sql() -> str:
    rows = [
        f"($${name}$$, {line_no}, $${text}$$)"
        for name, lines in EDGE_CASE_EXTRACTS.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return f"VALUES {', '.join(rows)}"


def _build_duplicate_rows_sql(query: str, copies: int, where: str = "true") -> str:
    """Return SQL that appends `copies` duplicates of the first row matching `where`."""
    first_row = f"FROM rows WHERE {where} ORDER BY ALL LIMIT 1"
    duplicates = f"SELECT * EXCLUDE i FROM (SELECT *, unnest(range({copies})) AS i FROM ({first_row}))"
    return f"WITH rows AS ({query}) FROM rows UNION ALL {duplicates}"


def _build_value_injection_sql(key: str, column: str, *values: str) -> str:
    """Return a CASE expression that injects each value into `column` for about 5% of rows."""
    cases = " ".join(f"WHEN {i} THEN {value}" for i, value in enumerate(values))
    return f"CASE hash({key}, '{column}') % 20 {cases} ELSE {column} END AS {column}"


# Skewed keys, boundary values, signed zeros, extreme magnitudes and hard-to-parse strings.
EDGE_CASE_OVERRIDES = {
    "borrowers": f"""
        SELECT * REPLACE (
            {_build_value_injection_sql("borrower_id", "utilization", _NEGATIVE_ZERO, "0.15", "-3", "'NaN'", "1e-300")},
            {_build_value_injection_sql("borrower_id", "debt_ratio", "0.8", "1e12", "NULL")},
            {_build_value_injection_sql("borrower_id", "dependents", _NEGATIVE_ZERO, "-1", "-1", "96")},
            1e9 + open_lines / 1000 AS open_lines)
        FROM borrowers
        UNION ALL
        SELECT -range - 1, DATE '2021-12-31' + range::INT % 2, 0,
               0.33, 45, 0, 0.5, NULL, 7, 0, 1, 0, 0
        FROM range(500)""",
    "source_lines": f"FROM source_lines UNION ALL {_build_line_values_sql()}",
    "account_scores": f"""
        SELECT * REPLACE (
            {_build_value_injection_sql("account_id", "pd", "0", "1", *["0.05"] * 7)},
            {_build_value_injection_sql("account_id", "score", "620", *["560"] * 7)},
            {_build_value_injection_sql("account_id", "challenger_pd", "NULL", "0", "1")},
            {_build_value_injection_sql("account_id", "age", "NULL", "29.5")})
        FROM account_scores""",
    "applicant_forms": _build_duplicate_rows_sql(
        f"""SELECT * REPLACE (
            {_build_value_injection_sql("application_id", "utilization", "'1e999'", "'1\n'", "'0x1p3'", "'.15'")},
            {_build_value_injection_sql("application_id", "age", "'-0'", "chr(9) || '40'", "'40f'", "'3.3e1'", "'  '")},
            {_build_value_injection_sql("application_id", "late_90", "'9.8E1'", "' 96. '", "'-inf'", "'٣'", "'1 2'")},
            {_build_value_injection_sql("application_id", "partner_id", "NULL", "-1")})
        FROM applicant_forms""",
        copies=600,
    ),
    "decisions": _build_duplicate_rows_sql(
        f"""SELECT * REPLACE (
            {_build_value_injection_sql("application_id", "score", "NULL", "560", "620")},
            {_build_value_injection_sql("application_id", "pd", "NULL", "0.05")},
            {_build_value_injection_sql("application_id", "verdict", "NULL", "'Approve'", "'decline'")},
            {_build_value_injection_sql("application_id", "override_reason", "'  '", "chr(9)")},
            {_build_value_injection_sql("application_id", "partner_id", "NULL", "-1")})
        FROM decisions""",
        copies=500,
    ),
    "outcomes": _build_duplicate_rows_sql(
        """FROM outcomes UNION ALL
        SELECT application_id, reported_at, 1 - bad FROM outcomes
        WHERE hash(application_id) % 9 = 0""",
        copies=500,
    ),
    "loans": _build_duplicate_rows_sql(
        f"""SELECT * REPLACE (
            {_build_value_injection_sql("loan_id", "issue_month", "'JAN-2022'", "'May-2019' || chr(10)", "'Mai-2020'")},
            {_build_value_injection_sql("loan_id", "employment_years", "' 4 '", "'NaN'", "''")},
            {_build_value_injection_sql("loan_id", "purpose", "'café'", "'cafe' || chr(769)", "NULL")})
        FROM loans""",
        copies=200,
        where="loan_status = 'Default'",
    ),
    "feature_specs": """
        SELECT * REPLACE (11 - feature_order AS feature_order,
            CASE feature WHEN 'age' THEN ' Age, "in" years ' WHEN 'late_90' THEN ''
                         ELSE display_label END AS display_label)
        FROM feature_specs""",
    "stored_models": """
        SELECT * REPLACE (40::DOUBLE AS base_odds, 25::DOUBLE AS pdo) FROM stored_models""",
    "stored_binners": """
        SELECT * REPLACE (
            CASE WHEN feature = 'debt_ratio' THEN 0.8
                 WHEN feature = 'age' AND model_name = 'previous' THEN 40
                 ELSE upper_cap END AS upper_cap,
            CASE WHEN feature IN ('open_lines', 'property_loans')
                 THEN list_transform(woes, lambda woe: sign(woe) / 2) ELSE woes END AS woes,
            CASE WHEN feature IN ('open_lines', 'property_loans') THEN -1
                 ELSE coefficient END AS coefficient)
        FROM stored_binners""",
    "points_cards": """
        SELECT * REPLACE (
            CASE WHEN feature = 'age' THEN 39 + bin_order ELSE upper_cap END AS upper_cap)
        FROM points_cards""",
}

# All-null and near-constant columns, and single-class samples.
DEGENERATE_OVERRIDES = {
    "borrowers": """
        SELECT * REPLACE (
            CASE WHEN year(observed_on) < 2022 THEN bad ELSE 0 END AS bad,
            CASE row_number() OVER (PARTITION BY bad ORDER BY observed_on, borrower_id)
                 WHEN 1 THEN 9 ELSE 0.5::DOUBLE END AS utilization,
            'NaN'::DOUBLE AS debt_ratio, NULL::DOUBLE AS monthly_income)
        FROM borrowers""",
    "source_lines": "FROM source_lines WHERE line_no = 1",
    "account_scores": """
        SELECT * REPLACE (
            CASE sample_name WHEN 'train' THEN bad ELSE 1 END AS bad,
            CASE sample_name WHEN 'train' THEN 0.02 ELSE pd END AS pd,
            CASE WHEN sample_name = 'train' OR bad = 1 THEN 600 ELSE score END AS score,
            CASE sample_name WHEN 'test' THEN age END AS age)
        FROM account_scores""",
    "applicant_forms": "FROM applicant_forms ORDER BY ALL LIMIT 1",
    "decisions": f"""
        SELECT * REPLACE ({_build_value_injection_sql("application_id", "score", "600")}) FROM decisions""",
    "outcomes": "FROM outcomes WHERE bad = 0 AND year(reported_at) = 2025",
    "loans": "FROM loans WHERE issue_month LIKE '%2019' AND loan_status = 'Fully Paid'",
    "stored_binners": """
        SELECT * REPLACE (
            CASE WHEN feature = 'age' AND model_name = 'current'
                 THEN coefficient END AS coefficient)
        FROM stored_binners""",
    "points_cards": "FROM points_cards WHERE bin_order <> 1",
}

EMPTY_OVERRIDES = {name: f"FROM {name} LIMIT 0" for name in GROWING_TABLES}
