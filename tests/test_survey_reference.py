"""Survey-layer jobs compared with their reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from layerwise.plans import survey
from tests.compare import duck, same_rows

CASES = [
    (survey.drop_duplicate_rows, survey.DROP_DUPLICATE_ROWS_SQL),
    (survey.impute_numeric_medians, survey.IMPUTE_NUMERIC_MEDIANS_SQL),
    (survey.fill_missing_text, survey.FILL_MISSING_TEXT_SQL),
    (survey.performance_level_counts, survey.PERFORMANCE_LEVEL_COUNTS_SQL),
    (survey.parse_detected_dates, survey.PARSE_DETECTED_DATES_SQL),
    (survey.late_submission_report, survey.LATE_SUBMISSION_REPORT_SQL),
    (survey.check_row_count, survey.CHECK_ROW_COUNT_SQL),
    (survey.check_column_count, survey.CHECK_COLUMN_COUNT_SQL),
    (survey.check_required_columns, survey.CHECK_REQUIRED_COLUMNS_SQL),
    (survey.check_not_null, survey.CHECK_NOT_NULL_SQL),
    (survey.check_value_ranges, survey.CHECK_VALUE_RANGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    actual = [tuple(r) for r in job(spark, base).collect()]
    expected = duck(sql, base, ["survey_responses", "expectation_rules"])
    assert same_rows(actual, expected) is None, same_rows(actual, expected)
