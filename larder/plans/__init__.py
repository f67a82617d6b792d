"""Runnable jobs, the report catalog, chart data and snapshot publishing."""
