"""Declared schemas of the raw business tables.

Tables are always read with these declared types, never with schema
inference: a file whose columns do not fit fails the read instead of
silently changing the meaning of a query.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DecimalType, IntegerType, LongType, ShortType,
                               StringType, StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D = StringType(), IntegerType(), LongType(), DateType()

DIM_CUSTOMERS = _schema(
    ("customer_key", L), ("customer_id", L), ("customer_number", S), ("first_name", S),
    ("last_name", S), ("country", S), ("marital_status", S), ("gender", S),
    ("birthdate", D), ("create_date", D))

DIM_PRODUCTS = _schema(
    ("product_key", L), ("product_id", L), ("product_number", S), ("product_name", S),
    ("category_id", S), ("category", S), ("subcategory", S), ("maintenance", S),
    ("cost", I), ("product_line", S), ("start_date", D))

FACT_SALES = _schema(
    ("order_number", S), ("product_key", L), ("customer_key", L), ("order_date", D),
    ("shipping_date", D), ("due_date", D), ("sales_amount", I), ("quantity", ShortType()),
    ("price", I))

TITLES = _schema(
    ("show_id", S), ("type", S), ("title", S), ("director", S), ("casts", S), ("country", S),
    ("date_added", S), ("release_year", I), ("rating", S), ("duration", S), ("listed_in", S),
    ("description", S))

LAYOFFS = _schema(
    ("company", S), ("location", S), ("industry", S), ("total_laid_off", I),
    ("percentage_laid_off", S), ("date", S), ("stage", S), ("country", S),
    ("funds_raised_millions", I))

INVENTORY = _schema(
    ("load_order", L), ("category", S), ("name", S), ("mrp", I), ("discountPercent", I),
    ("availableQuantity", I), ("discountedSellingPrice", I), ("weightInGms", I),
    ("outOfStock", S), ("quantity", I))

JOB_POSTINGS = _schema(
    ("job_id", L), ("role", S), ("job_title", S), ("company_name", S), ("job_country", S),
    ("posted_at", TimestampNTZType()), ("annual_salary", I), ("skills", S))

POS_SALES = _schema(
    ("line_id", L), ("transaction_id", L), ("sold_at", TimestampNTZType()),
    ("received_at", TimestampNTZType()), ("store_location", S), ("product_category", S),
    ("product_name", S), ("size", S), ("quantity", I), ("unit_price", DecimalType(8, 2)))

RETAIL_ORDERS = _schema(
    ("order_id", L), ("line_no", I), ("order_date", D), ("ship_date", D), ("customer_id", L),
    ("customer_name", S), ("segment", S), ("state", S), ("category", S), ("sub_category", S),
    ("product_name", S), ("sales", DecimalType(12, 2)), ("quantity", I),
    ("discount", DecimalType(4, 2)), ("profit", DecimalType(12, 2)))

#: Declared schema of every raw table, by table name.
RAW_TABLES: dict[str, StructType] = {
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "fact_sales": FACT_SALES,
    "titles": TITLES,
    "layoffs": LAYOFFS,
    "inventory": INVENTORY,
    "job_postings": JOB_POSTINGS,
    "pos_sales": POS_SALES,
    "retail_orders": RETAIL_ORDERS,
}

#: Declared maximum lengths, in characters, of the catalog's text columns.
TITLE_LENGTHS = {
    "show_id": 10, "type": 10, "title": 150, "director": 250, "casts": 1000,
    "country": 150, "date_added": 50, "rating": 10, "duration": 15, "listed_in": 100,
    "description": 250,
}
