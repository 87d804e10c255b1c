"""Structured Streaming versions of the daily and hourly reports."""

from casebook.streaming.reports import (
    daily_invoice_report,
    hourly_ride_report,
    invoice_daily_stream,
    ride_demand_stream,
    run_report,
)

__all__ = [
    "daily_invoice_report",
    "hourly_ride_report",
    "invoice_daily_stream",
    "ride_demand_stream",
    "run_report",
]
