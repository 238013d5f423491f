"""Exporting a table to a text layout and importing it back is the
identity; the headered CSV reader keeps file order."""

from pyspark.sql import functions as F

from tillsight.operators import orders
from tillsight.sources.purchase_csv import read_purchases


def test_csv_reader_keeps_file_order(spark, tmp_path):
    # A small invented till export; user 1 returns after user 2.
    header = ("User_ID,Product_ID,Gender,Age,Occupation,City_Category,Stay_In_Current_City_Years,"
              "Marital_Status,Product_Category_1,Product_Category_2,Product_Category_3,Purchase")
    body = ["1,P1,F,0-17,10,A,2,0,5,,,100", "1,P2,F,0-17,10,A,2,0,5,8,,200", "2,P1,M,55+,0,C,4+,1,5,,,110",
            "1,P3,F,0-17,10,A,2,0,1,2,14,310"]
    path = tmp_path / "train.csv"
    path.write_text("\n".join([header] + body) + "\n")
    df = read_purchases(spark, str(path))[0].withColumnRenamed("row_no", "line_id")
    assert dict(df.dtypes)["purchase"] == "bigint" and dict(df.dtypes)["category_2"] == "int"
    rows = df.orderBy("line_id").collect()
    assert [r["product_id"] for r in rows] == ["P1", "P2", "P1", "P3"]
    assert rows[0]["category_2"] is None and rows[3]["category_3"] == 14
    ids = orders.assign_order_ids(df.select("line_id", "user_id", "product_id")).orderBy("line_id")
    assert [r["order_id"] for r in ids.collect()] == [1, 1, 2, 3]
    assert df.where(F.col("stay_years") == "4+").count() == 1


def test_read_purchases_and_distinct_keys(spark, tmp_path):
    from tillsight.operators import catalog

    # A small invented till export with a repeated product.
    header = ("User_ID,Product_ID,Gender,Age,Occupation,City_Category,Stay_In_Current_City_Years,"
              "Marital_Status,Product_Category_1,Product_Category_2,Product_Category_3,Purchase")
    body = ["1,P1,F,0-17,10,A,2,0,5,,,100", "2,P1,M,55+,0,C,4+,1,5,,,110", "1,P3,F,0-17,10,A,2,0,1,2,14,310"]
    path = tmp_path / "train.csv"
    path.write_text("\n".join([header] + body) + "\n")
    df = read_purchases(spark, str(path))[0]
    assert sorted(r["product_id"] for r in catalog.distinct_keys(df, "product_id").collect()) == ["P1", "P3"]
    assert sorted(r["user_id"] for r in catalog.distinct_keys(df, "user_id").collect()) == [1, 2]


def test_sorted_text_export_part_files_keep_order(spark, tmp_path):
    from pathlib import Path

    from tillsight.plans.output import write_text

    df = spark.range(5000).select((F.lit(4999) - F.col("id")).alias("n")).repartition(7)
    out = tmp_path / "sorted"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_text(df.orderBy("n").select(F.format_string("%05d", "n").alias("line")), str(out))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(Path(out).glob("part-*"))
    assert len(parts) > 1
    lines = [x for p in parts for x in p.read_text().splitlines()]
    assert lines == [f"{i:05d}" for i in range(5000)]


def test_positions_without_broadcast_match(spark, tmp_path):
    from tillsight.sources import positions

    folder = tmp_path / "many"
    folder.mkdir()
    for name in ("a.txt", "b.txt"):
        (folder / name).write_text("".join(f"{name}-{i:05d}\n" for i in range(6000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        raw = spark.read.text(str(folder)).select(*positions.position_columns(), F.col("value").alias("line"))
        got = {}
        for limit in (0, positions.MAX_BROADCAST_SPLITS):
            rows = positions.with_file_positions(raw, max_broadcast_splits=limit).orderBy("_position").collect()
            got[limit] = [(r["line"], r["_line_no"]) for r in rows]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = [(f"{n}-{i:05d}", i + 1) for n in ("a.txt", "b.txt") for i in range(6000)]
    assert got[0] == want and got[positions.MAX_BROADCAST_SPLITS] == want


def test_csv_reader_keeps_file_order_across_splits(spark, tmp_path):
    # A made-up till export long enough to span several file splits.
    header = ("User_ID,Product_ID,Gender,Age,Occupation,City_Category,Stay_In_Current_City_Years,"
              "Marital_Status,Product_Category_1,Product_Category_2,Product_Category_3,Purchase")
    body = [f"{1 + (i // 3) % 5},P{i:06d},F,26-35,4,B,1,0,5,,,{i}" for i in range(5000)]
    path = tmp_path / "train.csv"
    path.write_text("\n".join([header] + body) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
    try:
        df = read_purchases(spark, str(path))[0]
        assert df.rdd.getNumPartitions() > 1
        rows = df.orderBy("row_no").select("product_id", "purchase").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r["purchase"] for r in rows] == list(range(5000))


def test_profile_text_reads_back_as_the_tables(spark, odd, tmp_path):
    from tillsight.plans import text

    text.export_profile_text(spark, odd, str(tmp_path / "out"))
    for layout, table in text.profile_tables(spark, odd, str(tmp_path / "again")).items():
        back = spark.read.parquet(str(tmp_path / "out" / "tables" / layout))
        assert set(back.columns) == set(table.columns)
        assert sorted(map(repr, back.collect())) == sorted(map(repr, table.select(back.columns).collect())), layout
