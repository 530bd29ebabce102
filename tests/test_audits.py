"""Checks of published salaries against reference SQL and a dense least-squares solution."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cohortlens.plans import audits
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_inconsistent_totals_match_reference_sql(spark, medium_dir, odd_dir, which):
    root = medium_dir if which == "medium" else odd_dir
    expected = duck(root).execute(audits.INCONSISTENT_SALARY_TOTALS_SQL).df()
    assert len(expected)
    assert_same_rows(audits.inconsistent_salary_totals(spark, root).toPandas(), expected)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_university_effect_matches_dense_solution(spark, small_dir, odd_dir, which):
    root = small_dir if which == "small" else odd_dir
    rows = duck(root).execute("""SELECT university, object_name, specialty, gender, education_level, year, average_salary_norm_med AS s
        FROM graduate_salaries""").df().dropna()
    rows = rows[np.isfinite(rows["s"]) & (rows["s"] > 0) & np.isfinite(rows["year"])]
    rows["year"] = np.trunc(rows["year"]).astype(int).astype(str)
    y = np.log(rows["s"].to_numpy())
    x = pd.get_dummies(rows.drop(columns="s"), prefix_sep="=").to_numpy(float)
    # Without its means, the regression needs no constant.
    effects = np.linalg.solve((x - x.mean(0)).T @ (x - x.mean(0)) + np.eye(x.shape[1]), (x - x.mean(0)).T @ (y - y.mean()))
    names = sorted(rows["university"].unique())
    effects, shares = effects[:len(names)], x.mean(0)[:len(names)]
    want = dict(zip(names, np.exp(y.mean() + effects - shares @ effects)))
    got = audits.university_salary_effect(spark, root).toPandas().set_index("university")
    assert set(got.index) == set(want) and got["n_rows"].sum() == len(rows)
    plain = np.exp(pd.Series(y, rows["university"]).groupby(level=0).mean())
    for name, row in got.iterrows():
        assert row["adjusted_salary"] == pytest.approx(want[name], rel=1e-3)
        assert row["plain_salary"] == pytest.approx(plain[name], rel=1e-9)
