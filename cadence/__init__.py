"""Engagement analytics for a music-streaming service, built on Spark DataFrames.

The package turns raw landing-zone tables (sessions, customers, subscriptions and
playback events) into engagement KPIs, a 5-minute traffic series with spike
alerts, a threshold classifier of engaged customers and curated gold tables.
Every operator maps DataFrames to DataFrames and leaves planning to Catalyst.
"""

__version__ = "0.1.0"
