"""Gold-star answers compared with their reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from layerwise.plans import gold
from tests.compare import duck, same_rows

CASES = [
    (gold.denormalized_star, gold.DENORMALIZED_STAR_SQL),
    (gold.income_percentiles, gold.INCOME_PERCENTILES_SQL),
    (gold.income_bands, gold.INCOME_BANDS_SQL),
    (gold.gpa_deciles, gold.GPA_DECILES_SQL),
    (gold.extreme_deciles, gold.EXTREME_DECILES_SQL),
    (gold.check_key_constraints, gold.CHECK_KEY_CONSTRAINTS_SQL),
    (gold.check_orphan_facts, gold.CHECK_ORPHAN_FACTS_SQL),
    (gold.unreferenced_dimension_rows, gold.UNREFERENCED_DIMENSION_ROWS_SQL),
    (gold.gold_table_row_counts, gold.GOLD_TABLE_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    actual = [tuple(r) for r in job(spark, base).collect()]
    expected = duck(sql, base, list(gold.STAR_TABLES))
    assert same_rows(actual, expected) is None, same_rows(actual, expected)
