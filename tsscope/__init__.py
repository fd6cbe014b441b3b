"""tsscope: time-series exploration on Spark.

Turns wide tables of timestamped readings into point, daily, weekly or
monthly series per feed; aggregates them (mean, counts, threshold counts,
exact or bounded-memory quantiles, custom aggregates); compares series by
ratio or 1-Wasserstein distance; and finds anomalies and change points.
Every operator is a ``DataFrame -> DataFrame`` function that handles many
series at once, keyed by the caller's ``by`` columns.
"""

__version__ = "0.1.0"
