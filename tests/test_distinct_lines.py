from pyspark.sql import functions as F

from tillsight.operators.catalog import distinct_categories
from tillsight.plans.ingest import import_purchase_csv
from tillsight.sources.ingest import check
from tillsight.sources.logs import PURCHASE_SCHEMA, distinct_lines

LINES = "line_id long, category_1 int, category_2 int, category_3 int"


def test_lines_are_dealt_out_before_copies_are_looked_for(spark):
    lines = distinct_lines(spark.range(50).select(F.floor(F.col("id") / 2).alias("line_id"), "id"), "line_id")
    plan = lines._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange" if "Exchange" in plan else "REPARTITION"):]
    assert sorted(r.line_id for r in lines.collect()) == list(range(25))


def test_a_line_counts_once_for_a_category_in_two_slots(spark):
    lines = distinct_lines(spark.createDataFrame([(1, 5, 5, None), (1, 5, 5, None), (2, 8, None, 5)], LINES), "category_1", "category_2", "category_3")
    assert {tuple(r) for r in distinct_categories(lines).collect()} == {(5, 2), (8, 1)}
    assert distinct_categories(lines)._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 2


def test_checked_lines_are_dealt_out_before_copies_are_looked_for(spark):
    plan = check(spark.createDataFrame([], PURCHASE_SCHEMA))._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange"):]


def test_only_malformed_csv_rows_keep_their_text(spark, tmp_path):
    # Made-up rows; the second has no product.
    (tmp_path / "a.csv").write_text("User_ID,Product_ID\n1,P1\n2,\n")
    import_purchase_csv(spark, str(tmp_path / "a.csv"), str(tmp_path / "out"))
    stored = spark.read.parquet(str(tmp_path / "out/_inputs/checked"))
    assert {(r.row_no, r.line) for r in stored.collect()} == {(1, None), (2, "2,")}
