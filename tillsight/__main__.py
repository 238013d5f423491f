"""Run one job over a folder of tables.

    python -m tillsight recommenders.cohort_recommend_evaluate /data/retail --out /data/out/cohort
    python -m tillsight mining.high_interest_rules /data/retail --show 20

The job is ``<module>.<function>`` of :mod:`tillsight.plans`; its result is
written as Parquet to ``--out`` (or shown with ``--show``).
"""

from __future__ import annotations

import argparse
import importlib

from tillsight.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillsight", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in tillsight.plans, such as sales.sales_report")
    parser.add_argument("data_dir", help="folder holding purchase_log, holdout_log and text_exports")
    parser.add_argument("--out", help="write the result here as Parquet; the folder must not exist yet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master, such as local[8]")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    func = getattr(importlib.import_module(f"tillsight.plans.{module_name}"), func_name)
    spark = build_session(master=args.master)
    result = func(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
