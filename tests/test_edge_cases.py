"""Hand-built edge cases: the report as written versus its stated intent, and dialect traps."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import (completed_months, concat_skip_null, floor_div, half_up_ratio,
                                  list_items)
from ledgerloom.operators import cleaning as cln
from ledgerloom.plans import catalog, inventory, layoffs, sales
from tests.frames import d, frame

# People, companies, titles, stores and amounts in these rows are made up for the tests.


def one(df, col):
    return [r[col] for r in df.collect()]


# --------------------------------------------------------------------------- column helpers

def test_completed_months(spark):
    df = spark.createDataFrame([(d("2021-01-31"), d("2021-02-28")), (d("2021-01-31"), d("2021-03-01")),
                                (d("2020-02-29"), d("2021-02-28")), (d("2020-05-10"), d("2020-05-10")),
                                (d("2010-06-15"), d("2000-01-01"))],
                               "a date, b date")
    assert one(df.select(completed_months("a", "b").alias("m")), "m") == [0, 1, 11, 0, -125]


def test_half_up_ratio_is_exact(spark):
    df = spark.createDataFrame([(201, 200), (49996, 10000001), (-7, 2), (7, 2), (1, 3), (5, 0)],
                               "n bigint, d bigint")
    got = one(df.select(half_up_ratio("n", "d", 2).alias("r")), "r")
    assert got == [Decimal("1.01"), Decimal("0.00"), Decimal("-3.50"), Decimal("3.50"),
                   Decimal("0.33"), None]


def test_floor_div(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (6, 3), (1, 0)], "n bigint, d bigint")
    assert one(df.select(floor_div("n", "d").alias("q")), "q") == [3, -4, 2, None]


def test_concat_keeps_the_space(spark):
    df = spark.createDataFrame([("Ana", None), (None, "Lee")], "f string, l string")
    got = one(df.select(concat_skip_null("f", F.lit(" "), "l").alias("n")), "n")
    assert got == ["Ana ", " Lee"]


def test_list_items(spark):
    df = spark.createDataFrame([("a, b,",), ("",), (None,), (" x ",)], "s string")
    assert one(df.select(list_items("s").alias("v")), "v") == [["a", "b", ""], [], [], ["x"]]


# --------------------------------------------------------------------------- sales

def _sales_lines(rows):
    return [dict({"order_number": f"SO{i}", "product_key": 1, "quantity": 1, "price": 1}, **r)
            for i, r in enumerate(rows)]


def test_running_total_orders_by_total_or_time(spark):
    s = frame(spark, "fact_sales", _sales_lines([
        {"order_date": d("2020-01-05"), "sales_amount": 30},
        {"order_date": d("2020-02-05"), "sales_amount": 10},
        {"order_date": d("2020-03-05"), "sales_amount": 10}]))
    by_total = {(r.order_month): r.running_total_sales for r in sales.running_sales(s).collect()}
    by_time = {(r.order_month): r.running_total_sales for r in
               sales.running_sales(s, order="time").collect()}
    assert by_total == {1: 50, 2: 20, 3: 20}
    assert by_time == {1: 30, 2: 40, 3: 50}


def test_previous_year_with_gap(spark):
    s = frame(spark, "fact_sales", _sales_lines([
        {"order_date": d("2011-05-01"), "sales_amount": 10},
        {"order_date": d("2013-05-01"), "sales_amount": 15}]))
    p = frame(spark, "dim_products", [{"product_key": 1, "product_name": "Bike"}])
    rows = {r.order_year: r for r in sales.yearly_product_performance(s, p).collect()}
    assert rows[2011].change_in_sales == "No Change" and rows[2011].py_sales is None
    assert rows[2013].py_sales == 10 and rows[2013].change_in_sales == "Increased"
    gap = {r.order_year: r for r in sales.yearly_product_performance(s, p, consecutive=True).collect()}
    assert gap[2013].py_sales is None and gap[2013].change_in_sales == "No Change"
    assert rows[2011].average_sales == Decimal("12.50") and rows[2011].avg_change == "Below Avg"


def _customer(key, **kw):
    return dict({"customer_key": key, "customer_id": key, "customer_number": f"C{key}",
                 "first_name": "Ana", "gender": "F", "create_date": d("2019-01-01")}, **kw)


def test_segment_boundary_at_5000(spark):
    lines = []
    for key, spend in ((1, 4999), (2, 5000), (3, 5001)):
        lines += [{"customer_key": key, "order_date": d("2020-01-01"), "sales_amount": spend},
                  {"customer_key": key, "order_date": d("2021-01-01"), "sales_amount": 0}]
    s = frame(spark, "fact_sales", _sales_lines(lines))
    c = frame(spark, "dim_customers", [_customer(k) for k in (1, 2, 3)])
    as_written = {r.customer_key: r.customer_segment for r in sales.customer_report(s, c).collect()}
    assert as_written == {1: "Regular", 2: "New", 3: "VIP"}
    intended = {r.customer_segment: r.total_customers
                for r in sales.customer_segments(s, c, inclusive=True).collect()}
    assert intended == {"Regular": 2, "VIP": 1}


def test_report_averages_counts_and_zero_divisors(spark):
    s = frame(spark, "fact_sales", [
        {"order_number": "A", "product_key": 1, "customer_key": 1, "order_date": d("2020-01-01"),
         "sales_amount": 4},
        {"order_number": "A", "product_key": 2, "customer_key": 1, "order_date": d("2020-01-01"),
         "sales_amount": 3},
        {"order_number": "B", "product_key": 1, "customer_key": 2, "order_date": d("2020-01-01"),
         "sales_amount": 90}])
    c = frame(spark, "dim_customers", [_customer(1, birthdate=d("1990-07-02")),
                                       _customer(2, last_name="Lee", birthdate=d("2005-07-01")),
                                       _customer(3, birthdate=d("2030-01-01"))])
    rep = {r.customer_key: r for r in sales.customer_report(s, c, as_of="2025-07-01").collect()}
    assert rep[1].total_orders == 2 and rep[1].avg_order_value == 3       # 7 over 2, truncated
    assert rep[1].age == 34 and rep[1].age_group == "50 and Above"     # 30-39 never matches
    assert rep[1].customer_name == "Ana " and rep[2].customer_name == "Ana Lee"
    assert rep[2].avg_monthly_spend == Decimal("90.00") and rep[2].age_group == "20-29"
    assert 3 not in rep  # no orders
    future = frame(spark, "fact_sales", _sales_lines([
        {"customer_key": 3, "order_date": d("2020-01-01"), "sales_amount": 1}]))
    assert sales.customer_report(future, c, as_of="2025-07-01").first().age_group == "Below 20"
    intended = {r.customer_key: r for r in sales.customer_report(
        s, c, as_of="2025-07-01", distinct_counts=True, exact_average=True,
        age_bands=sales.INTENDED_AGE_BANDS, inclusive=True, on_zero="null").collect()}
    assert intended[1].total_orders == 1 and intended[1].avg_order_value == Decimal("7.00")
    assert intended[1].age_group == "30-39" and intended[2].avg_monthly_spend is None


def test_repeated_dimension_rows_multiply_facts(spark):
    s = frame(spark, "fact_sales", _sales_lines([
        {"customer_key": 1, "order_date": d("2020-01-01"), "sales_amount": 10}]))
    c = frame(spark, "dim_customers", [_customer(1), _customer(1)])
    r = sales.customer_report(s, c).collect()
    assert len(r) == 1 and r[0].total_sales == 20 and r[0].total_orders == 2


def test_cost_bands_and_product_segments(spark):
    p = frame(spark, "dim_products", [{"product_key": i, "cost": c} for i, c in
                                      enumerate([99, 100, 500, 501, 1000, None])])
    got = {r.cost_range: r.total_products for r in sales.cost_segments(p).collect()}
    assert got == {"Below 100": 1, "100-500": 2, "500-1000": 2, "Above 1000": 1}
    lines = [{"product_key": k, "order_date": d("2020-01-01"), "sales_amount": v}
             for k, v in enumerate([9999, 10000, 50000, 50001])]
    prods = frame(spark, "dim_products", [{"product_key": k, "product_name": str(k)} for k in range(4)])
    seg = {r.product_key: r.product_segment
           for r in sales.product_report(frame(spark, "fact_sales", _sales_lines(lines)), prods).collect()}
    assert seg == {0: "Low Performer", 1: "Mid Range", 2: "Mid Range", 3: "High Performer"}


# --------------------------------------------------------------------------- catalog

def _title(i, **kw):
    return dict({"show_id": f"s{i}", "type": "Movie", "title": f"T{i}"}, **kw)


def test_longest_movie_text_versus_numeric(spark):
    t = frame(spark, "titles", [_title(1, duration="99 min"), _title(2, duration="312 min")])
    assert one(catalog.longest_movie(t), "duration") == ["99 min"]
    assert one(catalog.longest_movie_numeric(t), "duration") == ["312 min"]


def test_country_share_exact_versus_member(spark):
    t = frame(spark, "titles", [_title(1, country="India", date_added="March 4, 2021"),
                                _title(2, country="India, Japan", date_added=" May 1, 2021")])
    assert one(catalog.country_yearly_share(t), "yearly_content") == [1]
    assert one(catalog.country_yearly_share(t, match="member"), "yearly_content") == [2]


def test_keywords_substring_versus_whole_word(spark):
    t = frame(spark, "titles", [_title(1, description="A test of skill"), _title(2),
                                _title(3, description="Kill. Then run"),
                                _title(4, description="violent but not violence-free")])
    sub = {r.category: r.total_count for r in catalog.keyword_labels(t).collect()}
    assert sub == {"Bad_Content": 3, "Good_Content": 1}
    word = {r.category: r.total_count for r in catalog.keyword_labels(t, whole_word=True).collect()}
    assert word == {"Bad_Content": 2, "Good_Content": 2}


def test_modal_rating_keeps_ties(spark):
    t = frame(spark, "titles", [_title(1, rating="R"), _title(2, rating="PG"), _title(3, rating=None),
                                _title(4, type="TV Show", rating=None)])
    got = sorted((r.type, r.rating or "") for r in catalog.most_common_rating(t).collect())
    assert got == [("Movie", ""), ("Movie", "PG"), ("Movie", "R"), ("TV Show", "")]


def test_bad_long_date_fails(spark):
    t = frame(spark, "titles", [_title(1, date_added="Mar 4, 2021")])
    with pytest.raises(Exception):
        catalog.recently_added(t).collect()


# --------------------------------------------------------------------------- layoffs

def _layoff(**kw):
    return dict({"company": "Acme", "total_laid_off": 10, "date": "3/6/2023"}, **kw)


def test_dedupe_before_or_after_standardizing(spark):
    raw = frame(spark, "layoffs", [_layoff(company=" Acme"), _layoff(company="Acme")])
    assert layoffs.clean_layoffs(raw).count() == 2
    assert layoffs.clean_layoffs(raw, dedupe_last=True).count() == 1


def test_fill_from_smallest_donor_keeps_row_count(spark):
    raw = frame(spark, "layoffs", [_layoff(industry=None), _layoff(industry="Travel", total_laid_off=1),
                                   _layoff(industry="Media", total_laid_off=2),
                                   _layoff(company="Solo", industry="")])
    got = sorted((r.company, r.industry or "-") for r in layoffs.clean_layoffs(raw).collect())
    assert got == [("Acme", "Media"), ("Acme", "Media"), ("Acme", "Travel"), ("Solo", "-")]


def test_country_dots_and_crypto(spark):
    raw = frame(spark, "layoffs", [_layoff(country="United States.."), _layoff(country="Czech Rep."),
                                   _layoff(industry="CryptoCurrency", country="united states.")])
    got = sorted((r.country, r.industry or "-") for r in layoffs.clean_layoffs(raw).collect())
    assert got == [("Czech Rep.", "Crypto"), ("United States", "Crypto"), ("united states", "Crypto")]


def test_bad_numeric_date_fails_and_preview_does_not(spark):
    raw = frame(spark, "layoffs", [_layoff(date="2/30/2023")])
    with pytest.raises(Exception):
        layoffs.clean_layoffs(raw).collect()
    assert one(layoffs.date_parse_preview(raw), "parsed_date") == [None]


def test_dense_rank_keeps_ties(spark):
    rows = [_layoff(company=f"C{i}", total_laid_off=v) for i, v in enumerate([9, 9, 8, 7, 6, 5, 4])]
    got = sorted(one(layoffs.top_companies_per_year(layoffs.clean_layoffs(
        frame(spark, "layoffs", rows))), "ranking"))
    assert got == [1, 1, 2, 3, 4, 5]


def test_duplicate_rows_number_surplus_copies(spark):
    rows = [_layoff()] * 4 + [_layoff(stage="Seed")] * 2 + [_layoff(company="Other")]
    got = sorted(one(layoffs.duplicate_rows(frame(spark, "layoffs", rows)), "row_num"))
    assert got == [2, 2, 3, 4]


def test_fill_candidates_are_a_times_b(spark):
    # Rows lacking an industry differ in headcount so deduplication keeps all three.
    rows = [_layoff(industry=None, total_laid_off=n) for n in (1, 2, 3)] + \
        [_layoff(industry="Media"), _layoff(industry="Travel")]
    assert layoffs.industry_fill_candidates(frame(spark, "layoffs", rows)).count() == 6


# --------------------------------------------------------------------------- inventory and cleaning

def _listing(order, **kw):
    return dict({"load_order": order, "category": "Fruits", "name": f"N{order}", "mrp": 1000,
                 "discountPercent": 10, "availableQuantity": 3, "discountedSellingPrice": 1000,
                 "weightInGms": 100, "outOfStock": "FALSE", "quantity": 1}, **kw)


def test_inventory_keys_prices_and_weights(spark):
    rows = [_listing(o, weightInGms=w) for o, w in zip([50, 7, 300, 12, 9], [1000, 1001, 5000, 5001, None])]
    clean = inventory.clean_inventory(frame(spark, "inventory", rows))
    got = sorted((r.sku_id, r.weightInGms) for r in clean.collect())
    assert [k for k, _ in got] == [1, 2, 3, 4, 5]
    assert dict(got)[1] == 1001          # load_order 7 comes first
    assert clean.first().mrp == Decimal("10.00")
    labels = {r.weightInGms: r.weight_category for r in inventory.weight_classes(clean).collect()}
    assert labels == {1000: "Low", 1001: "Medium", 5000: "Medium", 5001: "Bulk", None: "Bulk"}
    by_stock = inventory.category_revenue(clean, weight_by="availableQuantity").first()
    assert by_stock.estimated_revenue == Decimal("150.00")


def test_inventory_weight_does_not_overflow(spark):
    clean = inventory.clean_inventory(frame(spark, "inventory", [
        _listing(1, weightInGms=2_000_000, availableQuantity=2_000)]))
    assert inventory.inventory_weight(clean).first().weight_per_category == 4_000_000_000


def test_inventory_rejects_long_names_and_big_prices(spark):
    with pytest.raises(Exception):
        inventory.clean_inventory(frame(spark, "inventory", [_listing(1, name="x" * 151)])).collect()
    with pytest.raises(Exception):
        inventory.clean_inventory(frame(spark, "inventory", [_listing(1, mrp=100_000_000)])).collect()


def test_delete_where_keeps_null_predicates(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "v int")
    assert sorted(one(cln.delete_where(df, F.col("v") == 1), "v"), key=str) == [2, None]


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    from ledgerloom.operators.keys import add_surrogate_key
    df = spark.range(0, 3000).select((F.col("id") * 7919 % 100003).alias("k"))
    for buckets in (1, 3, 17):
        got = add_surrogate_key(df.repartition(5), "sku", ["k"], buckets=buckets)
        rows = sorted((r.k, r.sku) for r in got.collect())
        assert [s for _, s in rows] == list(range(1, 3001))


# --------------------------------------------------------------------------- options

def test_duplicates_on_a_key_subset(spark):
    from ledgerloom.operators.cleaning import find_duplicates
    rows = [("a", 1), ("a", 1), ("a", 2), (None, 5), (None, 6), ("b", 1)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = sorted((r.k or "-", r.v, r.row_num) for r in find_duplicates(df, ["k"]).collect())
    assert got == [("-", 6, 2), ("a", 1, 2), ("a", 2, 3)]


def test_actor_questions_for_movies_only(spark):
    t = frame(spark, "titles", [_title(1, casts="Mira Sol", release_year=2020),
                                _title(2, type="TV Show", casts="mira sol", release_year=2021),
                                _title(3, casts="Mira Sol", release_year=2010)])
    assert catalog.actor_titles(t, "Mira", "2025-07-01").count() == 2
    assert catalog.actor_titles(t, "Mira", "2025-07-01", type_="Movie", count=True).first().titles == 1


def test_product_report_intended_options(spark):
    s = frame(spark, "fact_sales", [
        {"order_number": "A", "product_key": 1, "customer_key": 1, "order_date": d("2020-01-01"),
         "sales_amount": 4},
        {"order_number": "A", "product_key": 1, "customer_key": 2, "order_date": d("2020-01-01"),
         "sales_amount": 3}])
    p = frame(spark, "dim_products", [{"product_key": 1, "product_name": "Bike"}])
    plain = sales.product_report(s, p).first()
    assert plain.total_orders == 2 and plain.avg_order_revenue == 3
    assert plain.avg_monthly_revenue == Decimal("7.00") and plain.total_customers == 2
    fixed = sales.product_report(s, p, distinct_counts=True, exact_average=True, on_zero="null").first()
    assert fixed.total_orders == 1 and fixed.avg_order_revenue == Decimal("7.00")
    assert fixed.avg_monthly_revenue is None


def test_pivot_table_counts(spark):
    from ledgerloom.operators.analytics import pivot_table
    df = spark.createDataFrame([("x", 1, 5), ("x", 2, 6), ("y", 3, 7)], "c string, y int, v int")
    out = {r.c: r for r in pivot_table(df, ["c"], F.col("y"), [1, 2], F.col("v"), "count",
                                       "n_{}").collect()}
    assert (out["x"].n_1, out["x"].n_2, out["y"].n_1) == (1, 1, 0)


def test_inventory_drop_ids_keep_other_keys(spark):
    rows = [_listing(o) for o in (10, 20, 30, 40)]
    got = sorted(r.sku_id for r in inventory.clean_inventory(frame(spark, "inventory", rows),
                                                             drop_ids=[2]).collect())
    assert got == [1, 3, 4]


def test_company_lookup_ignores_case_not_spaces(spark):
    raw = frame(spark, "layoffs", [_layoff(company="Acme"), _layoff(company="ACME"),
                                   _layoff(company=" Acme"), _layoff(company="Other")])
    assert sorted(one(layoffs.company_lookup(raw, "acme"), "company")) == ["ACME", "Acme"]


def test_title_profile_counts(spark):
    t = frame(spark, "titles", [
        _title(1, director="", duration="90 min", rating="PG", date_added="March 4, 2021",
               release_year=2020),
        _title(2, director=" Ana ", duration="2 Seasons", rating="74 min", date_added="2021-03-04",
               release_year=1800),
        _title(3, director=None, duration="1 hr", type="90 min")])
    got = {r.column_name: (r.nulls, r.blanks, r.padded, r.bad)
           for r in catalog.title_profile(t).collect()}
    assert got["director"] == (1, 1, 1, 0)
    assert got["duration"][3] == 1 and got["rating"][3] == 1 and got["type"][3] == 1
    assert got["date_added"] == (1, 0, 0, 1) and got["release_year"] == (1, 0, 0, 1)
    assert len(got) == 12


def test_date_text_must_have_the_exact_shape(spark):
    from ledgerloom.functions import parse_long_date, parse_month_day_year
    numeric = spark.createDataFrame([(v,) for v in ["3/6/2023", "03/06/2023", "3/6/23", "3/6/2023 ",
                                                    "3/6/-2023", "2/30/2023"]], "s string")
    got = one(numeric.select(parse_month_day_year("s", strict=False).cast("string").alias("d")), "d")
    assert got == ["2023-03-06", "2023-03-06", None, None, None, None]
    long = spark.createDataFrame([(v,) for v in ["  march 4, 2021", "March 04, 2021", "March 4, 21",
                                                 "March  4, 2021", "March 4, 2021 ", "Mar 4, 2021"]],
                                 "s string")
    got = one(long.select(parse_long_date("s", strict=False).cast("string").alias("d")), "d")
    assert got == ["2021-03-04", "2021-03-04", None, None, None, None]
