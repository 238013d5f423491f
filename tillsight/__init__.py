"""tillsight: retail purchase analytics on Spark.

From a till log of who bought what, tillsight numbers shopping orders, builds
baskets and a product catalogue of category signatures, mines frequent
itemsets and association rules, segments customers with k-means, builds
category-, cohort- and signature-based recommendations and scores them on a
hold-out log. Every operator is a DataFrame-in, DataFrame-out function so that
Catalyst plans the whole job and the work stays distributed.

Subpackages:

* ``sources``   - typed readers for the purchase logs, validation and
  quarantine, bulk import and export of the delimited text layouts.
* ``functions`` - column expressions shared by operators (codes, keys,
  rounding, text field parsing).
* ``operators`` - the relational building blocks (orders, catalogue, sales,
  profiles, mining, segments, recommenders, evaluation, sketches).
* ``plans``     - end-to-end jobs over a folder of tables, each a function of
  ``(spark, data_dir)`` returning its result DataFrame.
* ``streaming`` - Structured Streaming jobs over arriving log files.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
