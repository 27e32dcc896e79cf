"""Inventory cleaning and analyses against their SQL restatements."""

from __future__ import annotations

import pytest

from ledgerloom.plans import inventory as v
from tests.sqlcheck import assert_same, duck

CASES = [
    (v.clean_inventory_job, v.CLEAN_INVENTORY_SQL),
    (v.clean_inventory_drop_zero_price_job, v.CLEAN_INVENTORY_DROP_ZERO_PRICE_SQL),
    (v.top_discounts_job, v.TOP_DISCOUNTS_SQL),
    (v.out_of_stock_products_job, v.OUT_OF_STOCK_PRODUCTS_SQL),
    (v.out_of_stock_premium_job, v.OUT_OF_STOCK_PREMIUM_SQL),
    (v.category_revenue_job, v.CATEGORY_REVENUE_SQL),
    (v.category_revenue_by_stock_job, v.CATEGORY_REVENUE_BY_STOCK_SQL),
    (v.premium_low_discount_job, v.PREMIUM_LOW_DISCOUNT_SQL),
    (v.top_discount_categories_job, v.TOP_DISCOUNT_CATEGORIES_SQL),
    (v.price_per_gram_job, v.PRICE_PER_GRAM_SQL),
    (v.weight_classes_job, v.WEIGHT_CLASSES_SQL),
    (v.inventory_weight_job, v.INVENTORY_WEIGHT_SQL),
    (v.stock_status_counts_job, v.STOCK_STATUS_COUNTS_SQL),
    (v.repeated_product_names_job, v.REPEATED_PRODUCT_NAMES_SQL),
    (v.zero_price_listings_job, v.ZERO_PRICE_LISTINGS_SQL),
    (v.missing_quantity_listings_job, v.MISSING_QUANTITY_LISTINGS_SQL),
    (v.distinct_inventory_categories_job, v.DISTINCT_INVENTORY_CATEGORIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)
