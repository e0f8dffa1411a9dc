"""aerocast: hourly time-series forecasting on Spark.

The package turns landed air-quality and weather payloads into a keyed panel
of hourly observations, builds lag, rolling and calendar features for every
series at once, trains and selects one regression model per forecast range,
and serves 72-hour forecasts with severity bands, alerts, trend reports and
feature attributions.  Every step is a DataFrame transformation, so the same
code runs on a laptop and on a cluster.
"""

__all__ = ["config", "session"]
