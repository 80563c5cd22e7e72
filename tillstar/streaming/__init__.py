"""Structured Streaming jobs that update tables incrementally as deliveries arrive."""

from tillstar.streaming.customers import stream_customer_rfm_base, stream_dim_customer
from tillstar.streaming.facts import stream_fact_upsert
from tillstar.streaming.files import stream_file_ingest
from tillstar.streaming.resent import stream_resent_line_filter
from tillstar.streaming.sales import stream_country_revenue, stream_hourly_sales

__all__ = [
    "stream_country_revenue",
    "stream_customer_rfm_base",
    "stream_dim_customer",
    "stream_fact_upsert",
    "stream_file_ingest",
    "stream_hourly_sales",
    "stream_resent_line_filter",
]
