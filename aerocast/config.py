"""Names and constants shared by every stage of the pipeline."""

from __future__ import annotations

from dataclasses import dataclass

# Key and time columns of the observation panel.
KEY = "city"
TS = "timestamp"
TARGET = "aqi"

# The eleven measures stored per reading, in stored column order.
MEASURES = [
    "aqi", "pm25", "pm10", "o3", "no2", "so2", "co",
    "temperature", "humidity", "pressure", "wind_speed",
]
# Columns carried by the fill policies: the measures plus the stored change rate.
FILLED = MEASURES + ["aqi_change_rate"]
CALENDAR = ["hour", "day_of_week", "day_of_month", "month"]

LAG_HOURS = (6, 24, 48, 168)
LAG_COLUMNS = [f"aqi_lag_{k}h" for k in LAG_HOURS]
ROLLING_COLUMN = "aqi_rolling_mean_24h"
ROLLING_ROWS = 24
CYCLICAL = ["hour_sin", "hour_cos", "month_sin", "month_cos", "dow_sin", "dow_cos"]

# The 24 base model inputs, in model input order.
BASE_INPUTS = FILLED + ["day_of_month"] + LAG_COLUMNS + [ROLLING_COLUMN] + CYCLICAL

# Horizon buckets: one model per inclusive range of forecast hours.
BUCKETS = [("short", 1, 24), ("medium", 25, 48), ("long", 49, 72)]
MAX_HORIZON = 72

# Algorithm order used to break ties between equally good candidates.
ALGORITHM_ORDER = ["ridge", "random_forest", "gradient_boosting", "neural_network"]

# US AQI severity bands: (inclusive low, inclusive high, name, colour).
BANDS = [
    (0, 50, "Good", "#00e400"),
    (51, 100, "Moderate", "#ffff00"),
    (101, 150, "Unhealthy for Sensitive Groups", "#ff7e00"),
    (151, 200, "Unhealthy", "#ff0000"),
    (201, 300, "Very Unhealthy", "#8f3f97"),
    (301, 500, "Hazardous", "#7e0023"),
]
ALERT_THRESHOLD = 150.0

# Serving history: the newest stored readings per series that feed the forecast.
SERVING_HISTORY_ROWS = 2024
# Rows of the serving grid used as the attribution background.
ATTRIBUTION_BACKGROUND_ROWS = 400
ATTRIBUTION_HORIZON = 12
ATTRIBUTION_TOP = 8

# Payload field names of the two history feeds and the stored names they map to.
AIR_FIELDS = [
    ("us_aqi", "aqi"), ("pm2_5", "pm25"), ("pm10", "pm10"), ("ozone", "o3"),
    ("nitrogen_dioxide", "no2"), ("sulphur_dioxide", "so2"), ("carbon_monoxide", "co"),
]
WEATHER_FIELDS = [
    ("temperature_2m", "temperature"), ("relative_humidity_2m", "humidity"),
    ("surface_pressure", "pressure"), ("wind_speed_10m", "wind_speed"),
]
FEED_FIELDS = {"air_quality": AIR_FIELDS, "weather": WEATHER_FIELDS}
TIME_LABEL_FORMAT = "yyyy-MM-dd'T'HH:mm"

STORED_COLUMNS = [TS, KEY] + MEASURES + CALENDAR + ["aqi_change_rate"]


@dataclass(frozen=True)
class FeaturePolicy:
    """How gaps are filled and how many values a rolling mean needs.

    ``fill_limit`` is the number of grid rows a value may be carried forward
    (``None`` means without limit); ``backfill`` also fills leading gaps from
    the first known value; ``rolling_min`` is the minimum number of values in
    the 24-row window; ``history_rows`` keeps only the newest stored readings
    of each series before gridding.
    """

    fill_limit: int | None
    backfill: bool
    rolling_min: int
    history_rows: int | None
    fill_derived: bool


TRAINING = FeaturePolicy(fill_limit=3, backfill=False, rolling_min=6,
                         history_rows=None, fill_derived=False)
SERVING = FeaturePolicy(fill_limit=None, backfill=True, rolling_min=1,
                        history_rows=SERVING_HISTORY_ROWS, fill_derived=True)
