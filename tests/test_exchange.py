"""Tables written for other tools come back without a changed value."""

from __future__ import annotations

import math

from riskloom.plans import exchange
from riskloom.sources.tables import export_csv, import_csv, read_table

# Made-up texts that CSV readers tend to change.
TEXTS = [None, "", " ", " padded ", '"', 'say "hi", then', "a,b", "\\", "\\N", "\\n", "\\\\n", "one\ntwo", "\\\n", "\n\\", "\r\n", "\r",
         "13.56%", "Dec-2018", "null", "NaN", "전 날   é", "#note", "'", '""', "\t"]


def test_csv_keeps_every_value(spark, tmp_path):
    numbers = [None, float("nan"), 0.1 + 0.2, -0.0, 1e300, float("inf")]
    rows = [(i, t, numbers[i % len(numbers)], t) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "n long, first string, x double, `last one` string")
    export_csv(df, str(tmp_path / "out"))
    got = sorted(tuple(r) for r in import_csv(spark, str(tmp_path / "out"), df.schema).collect())
    assert [repr(r) for r in got] == [repr(r) for r in rows]


def test_csv_reports_lines_that_do_not_fit(spark, tmp_path):
    (tmp_path / "in.csv").write_text("n,t\n1,a\nmany,b\n3,c,d\n")  # made-up bad lines
    schema = spark.createDataFrame([], "n long, t string").schema
    got = import_csv(spark, str(tmp_path / "in.csv"), schema, rejected="bad_line").collect()
    assert [r.bad_line for r in got] == [None, "many,b", "3,c,d"]
    assert got[0].n == 1 and got[0].t == "a"


def _rows(df):
    plain = lambda v: None if isinstance(v, float) and math.isnan(v) else v
    return sorted(repr([plain(v) for v in r]) for r in df.collect())


def test_loans_come_back_from_csv(spark, sf_small):
    want = read_table(spark, sf_small, "loan_book").distinct().select(*exchange.LOAN_COLUMNS)
    assert _rows(exchange.loan_csv_import(spark, sf_small)) == _rows(want)


def test_recipes_come_back_from_json(spark, sf_small):
    want = read_table(spark, sf_small, "recipes").distinct().drop("embedding")
    got = exchange.recipe_json_import(spark, sf_small)
    assert got.columns == want.columns and _rows(got) == _rows(want)
