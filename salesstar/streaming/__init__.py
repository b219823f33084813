"""Structured Streaming jobs over arriving order lines."""

from salesstar.streaming.sales import (
    cleansed_lines,
    monthly_totals,
    read_monthly_sales,
    read_sales_stream,
    stream_monthly_sales,
    stream_silver_sales,
)

__all__ = ["cleansed_lines", "monthly_totals", "read_monthly_sales", "read_sales_stream", "stream_monthly_sales",
           "stream_silver_sales"]
