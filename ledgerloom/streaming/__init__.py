"""Structured Streaming jobs."""

from ledgerloom.streaming.pos_hourly import (fold_hourly_sales, hourly_store_sales,
                                             read_hourly_sales, start_hourly_sales_stream)

__all__ = ["fold_hourly_sales", "hourly_store_sales", "read_hourly_sales", "start_hourly_sales_stream"]
