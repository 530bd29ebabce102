"""Analytics jobs against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from cohortlens.plans import analytics as A
from tests.compare import assert_same_rows, duck

CASES = [
    (A.top_specialties_by_year, A.TOP_SPECIALTIES_BY_YEAR_SQL),
    (A.top_specialties_matrix, A.TOP_SPECIALTIES_MATRIX_SQL),
    (A.top_regions_by_year, A.TOP_REGIONS_BY_YEAR_SQL),
    (A.top_regions_matrix, A.TOP_REGIONS_MATRIX_SQL),
    (A.salary_forecast, A.SALARY_FORECAST_SQL),
    (A.forecast_summary, A.FORECAST_SUMMARY_SQL),
    (A.list_regions, A.LIST_REGIONS_SQL),
    (A.list_universities, A.LIST_UNIVERSITIES_SQL),
    (A.list_specialties, A.LIST_SPECIALTIES_SQL),
    (A.year_range, A.YEAR_RANGE_SQL),
    (A.available_filters, A.AVAILABLE_FILTERS_SQL),
    (A.top_specialties_all_regions, A.TOP_SPECIALTIES_ALL_REGIONS_SQL),
    (A.top_regions_all_series, A.TOP_REGIONS_ALL_SERIES_SQL),
    (A.forecast_every_series, A.FORECAST_EVERY_SERIES_SQL),
    (A.top_specialties_matrix_all_regions, A.TOP_SPECIALTIES_MATRIX_ALL_REGIONS_SQL),
    (A.salary_forecast_all_series, A.SALARY_FORECAST_ALL_SERIES_SQL),
    (A.backtest_salary_forecast, A.BACKTEST_SALARY_FORECAST_SQL),
    (A.salary_gender_gap, A.SALARY_GENDER_GAP_SQL),
    (A.series_coverage, A.SERIES_COVERAGE_SQL),
    (A.university_salary_trend, A.UNIVERSITY_SALARY_TREND_SQL),
]


def _as_tuples(df):
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(lambda v: tuple(int(x) for x in v) if hasattr(v, "__len__") and not isinstance(v, str)
                              else v)
    return df


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    root = small_dir if which == "small" else odd_dir
    actual = _as_tuples(job(spark, root).toPandas())
    expected = _as_tuples(duck(root).execute(sql).df())
    assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-4)
