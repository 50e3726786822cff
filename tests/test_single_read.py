import pytest
from pyspark.sql import functions as F

from riskframe.plans import common, evaluation


@pytest.mark.parametrize("query, column", [(evaluation.label_frequency, "record_id")
                                           ])
def test_current_records_are_derived_once(spark, sf0001, monkeypatch, query, column):
    current, seen = common.current, spark.sparkContext.accumulator(0)

    @F.pandas_udf(current(spark, sf0001).schema[column].dataType)
    def counted(values):
        seen.add(len(values))
        return values

    monkeypatch.setattr(common, "current", lambda *a: current(*a).withColumn(column, counted.asNondeterministic()(column)))
    assert query(spark, sf0001).collect()
    assert 0 < seen.value <= current(spark, sf0001).count()
