"""Preparation jobs against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import math

import pytest

from cohortlens.plans import preparation as P
from tests.compare import assert_same_rows, duck

CASES = [
    (P.coerce_year, P.COERCE_YEAR_SQL),
    (P.dedupe_salary_rows, P.DEDUPE_SALARY_ROWS_SQL),
    (P.missing_by_column, P.MISSING_BY_COLUMN_SQL),
    (P.missing_totals, P.MISSING_TOTALS_SQL),
    (P.missing_by_release, P.MISSING_BY_RELEASE_SQL),
    (P.impute_salary_medians, P.IMPUTE_SALARY_MEDIANS_SQL),
    (P.impute_work_study_share, P.IMPUTE_WORK_STUDY_SHARE_SQL),
    (P.trim_three_sigma, P.TRIM_THREE_SIGMA_SQL),
    (P.label_encode_categories, P.LABEL_ENCODE_CATEGORIES_SQL),
    (P.clean_salary_table, P.CLEAN_SALARY_TABLE_SQL),
    (P.split_three_way, P.SPLIT_THREE_WAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    root = small_dir if which == "small" else odd_dir
    actual = job(spark, root).toPandas()
    expected = duck(root).execute(sql).df()
    assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-6)


def test_select_feature_columns(spark, small_dir):
    rows = [tuple(r) for r in P.select_feature_columns(spark, small_dir).orderBy("position").collect()]
    assert [name for _, name in rows] == [
        "object_level", "object_name", "gender", "education_level", "university",
        "specialty_section", "specialty", "year", "years_since_graduation",
        "percent_combine_work_and_study"]
    assert [p for p, _ in rows] == list(range(10))


def test_select_feature_columns_needs_target(spark, small_dir):
    with pytest.raises(ValueError):
        P.select_feature_columns(spark, small_dir, target="no_such_column")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_medians_within_rank_error(spark, small_dir, odd_dir, which):
    root = small_dir if which == "small" else odd_dir
    got = {tuple(r[:3]): (r[3], r[4]) for r in P.approx_salary_medians(spark, root).collect()}
    bounds = duck(root).execute(P.APPROX_MEDIAN_BOUNDS_SQL).fetchall()
    assert len(got) == len(bounds)
    for obj, uni, spec, n, values in bounds:
        gn, median = got[(obj, uni, spec)]
        assert gn == n
        lo = max(1, min(n, math.floor(0.49 * n)))
        hi = max(1, min(n, math.ceil(0.51 * n)))
        assert median in values[lo - 1:hi], (obj, uni, spec, n, median)
