"""Failed checks stop a job even where the bad row would have been deleted."""

from __future__ import annotations

import pytest

from ledgerloom.operators.cleaning import conform_schema
from ledgerloom.plans import inventory, layoffs, sales
from tests.frames import d, frame

# All rows are made up for the tests; the tables are read from Parquet, as in production.


@pytest.fixture
def stored(spark, tmp_path):
    def write(table, rows):
        frame(spark, table, rows).write.parquet(str(tmp_path / table))
        return spark.read.parquet(str(tmp_path / table))
    return write


@pytest.mark.parametrize("dedupe_last", [False, True])
def test_impossible_date_in_a_deleted_row(stored, dedupe_last):
    raw = stored("layoffs", [{"company": "A", "date": "2/30/2023"}, {"company": "B", "date": "2/3/2023", "total_laid_off": 1}])
    with pytest.raises(Exception, match="not a valid"):
        layoffs.clean_layoffs(raw, dedupe_last, check_deleted=True).collect()


def test_long_name_in_a_deleted_listing(stored):
    raw = stored("inventory", [{"load_order": 1, "name": "x" * 151, "mrp": 0, "discountedSellingPrice": 0}])
    with pytest.raises(Exception, match="longer than"):
        inventory.clean_inventory(raw, drop_zero_price=True).collect()


def test_cast_that_changes_a_number(spark):
    prices = spark.createDataFrame([(3.0,), (3.7,)], "price double")
    assert conform_schema(prices.where("price = 3"), {"price": "int"}).first().price == 3
    with pytest.raises(Exception, match="does not fit"):
        conform_schema(prices, {"price": "int"}).collect()


def test_heavy_products_have_a_price_per_gram(stored):
    raw = stored("inventory", [{"load_order": 1, "name": "crate", "mrp": 1, "discountedSellingPrice": 900_000,
                                "weightInGms": 30_000_000}])
    assert inventory.price_per_gram(inventory.clean_inventory(raw)).first().price_per_gram is not None


def test_exact_tie_of_monthly_means(stored):
    months = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 1, 50)]  # means 1/3, 1/3, 1/3 and 1/50 average 0.255
    rows = [{"order_date": d(f"2023-0{m}-01"), "price": total if i == 0 else 0} for m, total, n in months for i in range(n)]
    last = sales.running_sales(stored("fact_sales", rows), "time").orderBy("order_month").collect()[-1]
    assert str(last.moving_average_price) == "0.26"
