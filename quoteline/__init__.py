"""quoteline: Spark jobs for a car-insurance consultation and partner-sales business.

Reports on partner dealers, judged contracts and cancellations, the data
checks behind them, ledger and lifecycle analytics, and the loading, merging
and streaming jobs that keep their inputs current. Every job is a DataFrame
plan over the source extracts; see ``quoteline.catalog`` for the list.
"""

__version__ = "0.1.0"
