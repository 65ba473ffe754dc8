"""clickweave: clickstream analytics for a web shop, built on Spark DataFrames.

Raw beacon log lines become typed, geolocated events; session, audience,
product and traffic reports are computed from the stored events, in batch and
with Structured Streaming.  Every job is a DataFrame plan: parsing uses
built-in column functions, lookups are joins, and reports are aggregates and
windows, so Catalyst and adaptive execution choose the physical strategy.
"""

__version__ = "0.1.0"
