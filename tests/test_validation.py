"""Validation jobs against brute-force SQL over the same Parquet tables (regular and odd data)."""

from __future__ import annotations

import os

import pytest
from compare import assert_same, duck

from reviewlens.plans import tables, validation_sql

CASES = [
    (tables.validate_reviews, validation_sql.VALIDATE_REVIEWS_SQL),
    (tables.split_dead_letters, validation_sql.SPLIT_DEAD_LETTERS_SQL),
    (tables.validate_reports, validation_sql.VALIDATE_REPORTS_SQL),
    (tables.split_entities, validation_sql.SPLIT_ENTITIES_SQL),
    (tables.cleanse_reviews, validation_sql.CLEANSE_REVIEWS_SQL),
    (tables.validate_bundles, validation_sql.VALIDATE_BUNDLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, which, job, sql):
    folder = os.path.join(data_root, which)
    want = duck(folder, sql)
    assert_same(job(spark, folder), want, list(want.columns))
