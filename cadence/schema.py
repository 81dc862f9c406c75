"""Column layouts of the rental tables and the rules that bound their categories."""

from __future__ import annotations

# The 17 fields of an hourly export, in export order.
HOUR_FIELDS = [
    "instant", "dteday", "season", "yr", "mnth", "hr", "holiday", "weekday",
    "workingday", "weathersit", "temp", "atemp", "hum", "windspeed",
    "casual", "registered", "cnt",
]

# The 16 fields of a daily export: the hourly layout without ``hr``.
DAY_FIELDS = [f for f in HOUR_FIELDS if f != "hr"]

# Columns the loader appends to both exports.
LOADER_COLUMNS = ["zone_id", "city", "loaded_at"]

# The 15 numeric hourly columns, in profiling order.
NUMERIC_COLUMNS = HOUR_FIELDS[2:]

# Category columns and their valid levels (inclusive whole-number ranges).
CATEGORY_LEVELS = {
    "season": (1, 4),
    "yr": (0, 1),
    "mnth": (1, 12),
    "hr": (0, 23),
    "holiday": (0, 1),
    "weekday": (0, 6),
    "workingday": (0, 1),
    "weathersit": (1, 4),
}

# Category columns in file order.
CATEGORY_COLUMNS = list(CATEGORY_LEVELS)

# Category order used by feature vectors: year first, then season.
FEATURE_CATEGORY_ORDER = [
    "yr", "season", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit",
]

# The four continuous weather measures.
WEATHER_COLUMNS = ["temp", "atemp", "hum", "windspeed"]

# Categories coded from 1 in the exports; tree inputs shift them to start at 0.
ONE_BASED_CATEGORIES = ["season", "mnth", "weathersit"]

# Number of levels of each feature category, in feature order.
FEATURE_CATEGORY_ARITY = {
    c: CATEGORY_LEVELS[c][1] - CATEGORY_LEVELS[c][0] + 1 for c in FEATURE_CATEGORY_ORDER
}

# Clustering features, unscaled, in report order.
CLUSTER_COLUMNS = [
    "cnt", "yr", "season", "mnth", "hr", "holiday", "weekday", "workingday",
    "weathersit", "temp", "atemp", "hum", "windspeed", "casual", "registered",
]

HOUR_KEY = ["zone_id", "dteday", "hr"]
DAY_KEY = ["zone_id", "dteday"]
