"""Text layout import on invented odd lines, and export round trips."""

import pytest
from pyspark.errors import AnalysisException
from tillsight.plans.output import write_table, write_text


def exports(spark, file_name, lines):
    rows = [(i, file_name, i, line) for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def test_existing_tables_are_never_replaced(spark, tmp_path):
    path = str(tmp_path / "kept")
    write_table(spark.range(3), path)
    with pytest.raises(AnalysisException):
        write_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3
