"""Column -> Column building blocks, all built-in Spark expressions."""

from takeover_watch.functions.epoch import (
    epoch_millis, event_day, event_time, utc_day, utc_hour_start, floor_div,
)
from takeover_watch.functions.identifiers import pseudonymize
from takeover_watch.functions.labels import (
    strict_boolean, label_error, label_feature, rules_fired,
)
from takeover_watch.functions.geo import parse_coordinate, haversine_km

__all__ = [
    "epoch_millis", "event_day", "event_time", "utc_day", "utc_hour_start", "floor_div",
    "pseudonymize", "strict_boolean", "label_error", "label_feature", "rules_fired",
    "parse_coordinate", "haversine_km",
]
