"""Purchase logs from headered CSV files. All rows here are made up for the tests."""

import pytest

from tillsight.plans.ingest import import_purchase_csv
from tillsight.sources.logs import CSV_COLUMNS

TITLES = list(CSV_COLUMNS)
ROWS = [
    ["1", "P1", " F", "0-17", "10", "A", "2", "0", "5", "", "", "100"],
    ["x2", "P1", "M", "55+", "0", "C", "4+", "1", "5", "", "", "110"],
    ["2", "", "M", "55+", "0", "C", "4+", "1", "5", "", "", "110"],
    ["3", "P,3", "M", "", "", "C", "4+", "1", "5", "8", "", "-7"],
    ["3", "P4", "M", "26-35", "1.5", "C", "4+", "1", "many", "", "", ""],
    ["9" * 30, "P4", "M", "26-35", "1", "C", "4+", "1", "", "", "", ""],
    ["4", "P5", "", "26-35", "7", "", "", "", "", "", "", "1"],
]
GOOD = [
    (1, 1, "P1", " F", "0-17", 10, "A", "2", 0, 5, None, None, 100),
    (4, 3, "P,3", "M", None, None, "C", "4+", 1, 5, 8, None, -7),
    (7, 4, "P5", None, "26-35", 7, None, None, None, None, None, None, 1),
]
BAD = {2: ["bad_user_id"], 3: ["missing_product_id"], 5: ["bad_occupation", "bad_category_1"], 6: ["bad_user_id"]}


def write(folder, rows_per_file, shuffled):
    folder.mkdir()
    for k in range(0, len(ROWS), rows_per_file):
        order = sorted(range(len(TITLES)), key=lambda i: (i * 7 + k) % 12) if shuffled else range(len(TITLES))
        lines = [TITLES, *ROWS[k : k + rows_per_file]]
        text = "\n".join(",".join(f'"{row[i]}"' if "," in row[i] else row[i] for i in order) for row in lines)
        (folder / f"part-{k:03d}.csv").write_text(text + "\n\n")


@pytest.mark.parametrize("rows_per_file,shuffled", [(7, False), (2, False), (3, True), (1, True)])
def test_files_and_column_order_do_not_matter(spark, tmp_path, rows_per_file, shuffled):
    write(tmp_path / "in", rows_per_file, shuffled)
    rows = import_purchase_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert rows.columns == ["row_no", *[name for name, _ in CSV_COLUMNS.values()]]
    assert [tuple(r) for r in rows.orderBy("row_no").collect()] == GOOD
    assert {r["row_no"]: r["reasons"] for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()} == BAD


def test_splits_missing_columns_and_headers_alone(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.csv").write_text("Product_ID,User_ID\n" + "".join(f"P{i},{i}\n" for i in range(5000)))
    (folder / "b.csv").write_text("Product_ID,User_ID\n")
    (folder / "c.csv").write_text("User_ID\n7\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = import_purchase_csv(spark, str(folder), str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = [(r["row_no"], r["user_id"], r["product_id"]) for r in rows.orderBy("row_no").collect()]
    assert got == [(i + 1, i, f"P{i}") for i in range(5000)]
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert [(r["row_no"], r["reasons"]) for r in bad] == [(5001, ["missing_product_id"])]
