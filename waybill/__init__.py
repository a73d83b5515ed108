"""Shipment analytics on Spark: delays, risk, bottlenecks, SLAs, alerts and reports."""

__version__ = "0.1.0"
