"""Incremental processing of order lines with Structured Streaming."""

from strata.streaming.sales import (
    category_revenue, clean_sales_stream, incremental_sales_load, live_category_revenue, read_sales_stream,
    streaming_revenue_by_category,
)

__all__ = ["category_revenue", "clean_sales_stream", "incremental_sales_load", "live_category_revenue",
           "read_sales_stream", "streaming_revenue_by_category"]
