"""Yearly tables stacked by a declared map."""

import os

import pytest

from riskframe.plans import harmonize
from riskframe.sources.tables import RESPONSES_SCHEMA, read_table
from riskframe.sources.waves import declared_columns, stack_waves
from tests.conftest import check_against_sql, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    root = os.path.join(data_dir(), folder)
    df = harmonize.align_waves(spark, root)
    check_against_sql(df, root, harmonize.ALIGN_WAVES_SQL, ["wave", "record_id"])
    assert all(df.schema[c].dataType == RESPONSES_SCHEMA[c].dataType for c in df.columns)


def test_a_name_that_changed_its_question(spark, sf0001):
    # q21 asks about smoking in 2013 and about strokes in 2016
    stacked = harmonize.align_waves(spark, sf0001)
    for wave, variable in ((2013, "smoked_code"), (2016, "stroke_code")):
        raw = read_table(spark, sf0001, f"interviews_{wave}").selectExpr("record_id", "cast(q21 as smallint)")
        aligned = stacked.where(f"wave = {wave}").select("record_id", variable)
        assert aligned.exceptAll(raw).count() == raw.exceptAll(aligned).count() == 0


MAP = [("sex_code", 1, "a"), ("sex_code", 2, "b"), ("bp_code", 1, "b"), ("bp_code", 2, "-")]


def test_gaps_are_errors(spark):
    def declared(rows):
        return declared_columns(spark.createDataFrame(rows, "variable string, wave int, column_name string"))

    columns = declared(MAP + MAP[:1])
    assert columns == {1: {"sex_code": "a", "bp_code": "b"}, 2: {"sex_code": "b"}}
    for rows, message in ((MAP[:3], "nothing about bp_code in 2"), (MAP + [("sex_code", 1, "c")], "declared twice"),
                          (MAP[:2] + [("bp_code", 1, "a"), MAP[3]], "same column")):
        with pytest.raises(ValueError, match=message):
            declared(rows)
    first, second = spark.createDataFrame([(1, 1, 2)], "id int, a int, b int"), spark.createDataFrame([(2, 2, 9)], "id int, b int, c int")
    for tables, message in (({1: first, 2: second}, "undeclared columns c"), ({1: first.drop("a")}, "columns a are missing"), ({3: first}, "not cover wave 3")):
        with pytest.raises(ValueError, match=message):
            stack_waves(tables, columns, "id", RESPONSES_SCHEMA)
    both = stack_waves({1: first, 2: second}, columns, "id", RESPONSES_SCHEMA, ignore=("c",))
    assert both.columns == ["wave", "id", "sex_code"] and sorted(map(tuple, both.collect())) == [(1, 1, 1), (2, 2, 2)]
