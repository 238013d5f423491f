from helpers import assert_same

from tillsight.plans import sales
from tillsight.plans import sql as ref


def test_category_sales_share_matches_sql(spark, sf01):
    assert_same(sales.category_sales_share(spark, sf01), ref.load("category_sales_share"), sf01)
