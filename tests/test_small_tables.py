"""Hand-made small tables with values worked out by hand: rankings, forecasts, preparation steps."""

from __future__ import annotations

import pytest

from cohortlens.operators import profiling
from cohortlens.plans import analytics as A

# Made-up salary panel for the test (Cyrillic names on purpose).
PANEL = [
    ("Москва", "МГУ", "Математика", 2022, 90000.0),
    ("Москва", "МГУ", "Физика", 2022, 85000.0),
    ("Москва", "МГУ", "Математика", 2023, 95000.0),
    ("СПб", "СПбГУ", "Математика", 2022, 70000.0),
    ("СПб", "СПбГУ", "Физика", 2023, 75000.0),
    ("Казань", "КФУ", "Математика", 2022, 60000.0),
]
PANEL_SCHEMA = "object_name string, university string, specialty string, year int, average_salary_norm_med double"


@pytest.fixture(scope="module")
def panel_root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("panel")
    spark.createDataFrame(PANEL, PANEL_SCHEMA).coalesce(1).write.parquet(str(root / "graduate_salaries.parquet"))
    return str(root)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_top_specialties_latest_year_is_per_slice(spark, panel_root):
    moscow = A.top_specialties_by_year(spark, panel_root, region="Москва")
    assert _rows(moscow, "specialty", "university", "year", "salary", "rank") == [
        ("Математика", "МГУ", 2022, 90000.0, 1), ("Математика", "МГУ", 2023, 95000.0, 1)]
    kazan = A.top_specialties_by_year(spark, panel_root, region="Казань")
    assert _rows(kazan, "specialty", "university", "year", "salary", "rank") == [("Математика", "КФУ", 2022, 60000.0, 1)]


def test_top_specialties_matrix(spark, panel_root):
    rows = A.top_specialties_matrix(spark, panel_root, region="Москва").collect()
    assert len(rows) == 1
    assert rows[0]["label"] == "Математика (МГУ)" and rows[0]["rank"] == 1
    assert rows[0]["y2022"] == 90000.0 and rows[0]["y2023"] == 95000.0 and rows[0]["y2021"] is None


def test_top_regions_min_data_points(spark, panel_root):
    msu = A.top_regions_by_year(spark, panel_root, university="МГУ", specialty="Математика")
    assert _rows(msu, "object_name", "year", "salary", "rank") == [
        ("Москва", 2022, 90000.0, 1), ("Москва", 2023, 95000.0, 1)]
    assert A.top_regions_by_year(spark, panel_root, university="КФУ", specialty="Математика").count() == 0
    assert A.top_regions_by_year(spark, panel_root, university="КФУ", specialty="Математика",
                                 min_data_points=1).count() == 1


def test_forecast_and_summary(spark, panel_root):
    rows = A.salary_forecast(spark, panel_root, region="Москва", specialty="Математика", university="МГУ")
    got = sorted((r.year, r.type, r.salary, r.confidence_lower, r.confidence_upper) for r in rows.collect())
    want = [(2022, "history", 90000.0, None, None), (2023, "history", 95000.0, None, None),
            (2024, "forecast", 100000.0, 85000.0, 115000.0), (2025, "forecast", 105000.0, 89250.0, 120750.0),
            (2026, "forecast", 110000.0, 93500.0, 126500.0)]
    for g, w in zip(got, want):
        assert g[:2] == w[:2]
        for a, b in zip(g[2:], w[2:]):
            assert (a is None and b is None) or a == pytest.approx(b)
    summary = A.forecast_summary(spark, panel_root, region="Москва", specialty="Математика", university="МГУ").first()
    assert summary.status == "ok" and summary.growth_rate_percent == pytest.approx(15.79)
    assert summary.r2_score == 1.0 and summary.avg_salary_last_year == 95000.0
    assert summary.avg_salary_forecast == pytest.approx(110000.0)
    few = A.forecast_summary(spark, panel_root, region="Казань", specialty="Математика", university="КФУ").first()
    assert few.status == "too_few_years" and few.growth_rate_percent is None
    none = A.forecast_summary(spark, panel_root, region="Казань", specialty="Физика", university="КФУ").first()
    assert none.status == "no_data"


def test_filter_lists(spark, panel_root):
    assert [r.region for r in A.list_regions(spark, panel_root).collect()] == ["Казань", "Москва", "СПб"]
    assert [r.university for r in A.list_universities(spark, panel_root).collect()] == ["КФУ", "МГУ", "СПбГУ"]
    assert [r.specialty for r in A.list_specialties(spark, panel_root, university="МГУ").collect()] == [
        "Математика", "Физика"]
    years = A.year_range(spark, panel_root).first()
    assert (years.min_year, years.max_year) == (2022, 2023)


# Made-up preparation table for the test: one missing value in each of two measures.
PREP = [
    ("Москва", "МГУ", "Математика", 2020, 80000.0, 75000.0, "Всего", "Бакалавриат"),
    ("Москва", "МГУ", "Физика", 2021, 85000.0, None, "Всего", "Бакалавриат"),
    ("СПб", "СПбГУ", "Математика", 2020, 70000.0, 65000.0, "Всего", "Бакалавриат"),
    ("СПб", "СПбГУ", "Физика", 2021, None, 68000.0, "Всего", "Бакалавриат"),
]
PREP_SCHEMA = ("object_name string, university string, specialty string, year int, "
               "average_salary_norm_med double, average_salary_fact_avg double, gender string, "
               "education_level string")


@pytest.fixture(scope="module")
def prep(spark):
    return spark.createDataFrame(PREP, PREP_SCHEMA)


def test_missing_profile(prep):
    by_column = {r.column_name: (r.missing_count, r.missing_percent) for r in profiling.missing_by_column(prep).collect()}
    assert by_column == {"average_salary_norm_med": (1, 25.0), "average_salary_fact_avg": (1, 25.0)}
    totals = profiling.missing_totals(prep).first()
    assert (totals.total_cells, totals.missing_cells, totals.missing_percent) == (32, 2, 6.25)


def test_ties_at_the_cut_go_to_the_smaller_key(spark, tmp_path):
    # Made-up region where four pairs tie on the mean salary of the latest year.
    rows = [("R", f"U{u}", f"S{s}", 2023, 100.0) for u in (2, 1) for s in (2, 1)] + [("R", "U9", "S9", 2023, 50.0)]
    root = tmp_path / "ties"
    spark.createDataFrame(rows, PANEL_SCHEMA).write.parquet(str(root / "graduate_salaries.parquet"))
    top = A.top_specialties_by_year(spark, str(root), region="R", top_n=3)
    assert _rows(top, "rank", "specialty", "university") == [(1, "S1", "U1"), (2, "S1", "U2"), (3, "S2", "U1")]


def test_year_coercion(spark):
    from cohortlens.functions.columns import year_int

    df = spark.createDataFrame([(2020.7,), (float("nan"),), (None,), (-3.5,), (2019.0,)], "year double")
    assert [r.y for r in df.select(year_int("year").alias("y")).collect()] == [2020, 0, 0, -3, 2019]


def test_flat_falling_and_zero_series(spark, tmp_path):
    # Made-up series: flat, falling below zero, and one whose last salary is 0.
    rows = [("Flat", "U", "S", 2020, 10.0), ("Flat", "U", "S", 2021, 10.0),
            ("Fall", "U", "S", 2020, 100.0), ("Fall", "U", "S", 2021, 10.0),
            ("Zero", "U", "S", 2020, 5.0), ("Zero", "U", "S", 2021, 0.0)]
    root = tmp_path / "series"
    spark.createDataFrame(rows, PANEL_SCHEMA).write.parquet(str(root / "graduate_salaries.parquet"))
    summary = {r.object_name: r for r in A.forecast_every_series(spark, str(root)).collect()}
    assert summary["Flat"].r2_score == 1.0 and summary["Flat"].growth_rate_percent == 0.0
    assert summary["Zero"].growth_rate_percent is None and summary["Zero"].status == "ok"
    fall = [r for r in A.salary_forecast_all_series(spark, str(root)).collect()
            if r.object_name == "Fall" and r.type == "forecast"]
    # Negative forecasts are not clamped, so the fixed-factor bounds swap order.
    assert all(r.salary < 0 and r.confidence_lower > r.confidence_upper for r in fall)
    assert min(r.salary for r in fall) == pytest.approx(-260.0)


def test_unified_names_are_stable(spark, odd_dir, tmp_path):
    from cohortlens.plans import preparation as P

    first = P.unify_name_spellings(spark, odd_dir, str(tmp_path / "once")).collect()
    groups = {}
    for r in first:
        groups.setdefault((r.column_name, " ".join(r.value.split()).lower()), set()).add(r.unified)
    assert all(len(v) == 1 for v in groups.values())
    import os

    os.rename(tmp_path / "once" / "graduate_salaries", tmp_path / "graduate_salaries.parquet")
    again = P.unify_name_spellings(spark, str(tmp_path), str(tmp_path / "twice")).collect()
    assert all(r.value == r.unified for r in again)
    assert sum(r.n_rows for r in again) == sum(r.n_rows for r in first)
