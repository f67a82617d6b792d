"""Surplus-food donation analytics on Spark.

Providers list surplus food and receivers claim it. ``larder`` answers the
questions asked of those tables — reports, headline numbers, filters,
contact lookups, change logs, CSV loads, data quality, estimates, models
and live streams — as DataFrame jobs. Start with :mod:`larder.plans.jobs`.
"""
