"""Release-line parsing, case files, encoding and the snapshot."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from cohortlens.operators.snapshot import CELL_KEY, upsert_snapshot


def _split_plain(line: str) -> list[str]:
    """Reference splitter: ';' outside double quotes, then unquote each field."""
    fields, cur, inside = [], [], False
    for ch in line:
        if ch == '"':
            inside = not inside
            cur.append(ch)
        elif ch == ";" and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


# Made-up release lines for the test: BOM, CR endings, quoting, tokens, odd counts.
HEADER = "﻿object_level;object_name;gender;university;specialty;year;average_salary_norm_med\r"
LINES = [
    'subject;"Region; North";total;"Uni ""A"" campus";01.01 Math;2019;50000\r',
    'subject;Region  B;female;Uni B;01.02 Phys;2019.0;NA\r',
    'subject;REGION C ;male;"";01.03 Chem;x;1e3',
    '',
    '\r',
    'subject;Region D;total;Uni D;01.04 Bio;2020',
    'subject;Region E;total;Uni E;01.05 Geo;2020;1;extra',
    'subject;"Region F;total;Uni F;01.06 Art;2021;7',
    'district;N/A;None;#N/A;null;nan;NaN',
    ' ;  ;n/a;Uni G;01.07 Law; 2022 ;+.5',
]


def test_older_release_never_replaces_newer(spark, tmp_path):
    cols = "object_level string, object_name string, gender string, education_level string, " \
           "university string, specialty_section string, specialty string, year double, " \
           "average_salary_norm_med double, loaded_at timestamp"
    new = spark.createDataFrame([("s", "R", "total", "b", "U", "A", "S", 2020.0, 2.0, dt.datetime(2022, 3, 1))], cols)
    old = spark.createDataFrame([("s", "R", "total", "b", "U", "A", "S", 2020.0, 1.0, dt.datetime(2021, 3, 1)),
                                 (None, "R", None, "b", "U", "A", "S", 2020.0, 5.0, dt.datetime(2021, 3, 1))], cols)
    root = str(tmp_path / "snap")
    upsert_snapshot(spark, root, new)
    after = upsert_snapshot(spark, root, old)
    got = sorted((r.object_level or "", r.average_salary_norm_med) for r in after.collect())
    assert got == [("", 5.0), ("s", 2.0)]
    assert after.where(F.col("object_level").isNull()).count() == 1


def test_revisions_compare_releases_not_loads(spark, tmp_path):
    import datetime as dt

    from cohortlens.operators.snapshot import CELL_KEY, first_and_latest

    def row(name, at, salary):
        return (*[name] * 7, 2020.0, dt.datetime.fromisoformat(at), salary)

    # "same" changes within one release only; "later" changes in the next one; a missing key part names no cell.
    rows = [row("same", "2021-03-01", 1.0), row("same", "2021-03-02", 2.0), row("later", "2021-03-01", 1.0),
            row("later", "2021-03-02", 3.0), row("later", "2022-03-01", 5.0), row(None, "2021-03-01", 1.0)]
    schema = ", ".join([f"{c} string" for c in CELL_KEY[:7]] + ["year double", "loaded_at timestamp",
                                                                 "average_salary_norm_med double"])
    got = {r.university: (r.first_release, r.latest_release, r.first_salary, r.latest_salary, r.n_releases)
           for r in first_and_latest(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"same": (2021, 2021, 2.0, 2.0, 1), "later": (2021, 2022, 3.0, 5.0, 2)}
