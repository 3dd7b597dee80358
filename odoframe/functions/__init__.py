"""Column expressions shared by the operators; all run inside the JVM."""

from odoframe.functions.geo import distance_m
from odoframe.functions.numeric import log_positive, rescale, safe_ratio
from odoframe.functions.text import strip_ws
from odoframe.functions.time import (
    day_label,
    epoch_to_text,
    local_date,
    local_midnight_instant,
    to_local,
    utc_instant,
    utc_text_to_local,
)

__all__ = [
    "day_label",
    "distance_m",
    "epoch_to_text",
    "local_date",
    "local_midnight_instant",
    "log_positive",
    "rescale",
    "safe_ratio",
    "strip_ws",
    "to_local",
    "utc_instant",
    "utc_text_to_local",
]
