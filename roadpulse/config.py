"""Constants that define the product's behaviour.

The classification thresholds, the reading field order and the display
styles must stay exactly as listed: the producer, the classifier and the
dashboard views all rely on the same values.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """Two-signal congestion rule: a reading is HIGH when either its speed
    or its ratio to free-flow speed is low, MEDIUM when either is moderate,
    LOW otherwise. All comparisons are strict."""

    ratio_high: float = 0.60
    ratio_medium: float = 0.80
    speed_high_kmh: float = 12.0
    speed_medium_kmh: float = 20.0


DEFAULT_THRESHOLDS = Thresholds()

# Congestion levels, worst first.
HIGH, MEDIUM, LOW = "HIGH", "MEDIUM", "LOW"
LEVELS = (HIGH, MEDIUM, LOW)

# Vehicle estimate: 50 + (1 - ratio) * 450, so it spans 50..500.
VEHICLES_BASE = 50.0
VEHICLES_SPAN = 450.0

# Field order of a reading on the wire and in the CSV reading log.
READING_FIELDS = (
    "location",
    "vehicles",
    "congestion_level",
    "current_speed",
    "freeflow_speed",
    "ratio",
    "confidence",
    "timestamp",
)

# Topic that carries reading messages.
READING_TOPIC = "traffic"

# Map marker styles per level: RGB colour and radius in metres.
LEVEL_COLORS = {
    "HIGH": (220, 50, 50),
    "MEDIUM": (255, 165, 0),
    "LOW": (40, 180, 80),
}
DEFAULT_COLOR = (128, 128, 128)
LEVEL_RADII = {"HIGH": 550, "MEDIUM": 400, "LOW": 280}
DEFAULT_RADIUS = 400

# Dashboard refresh and trend length.
TICK_SECONDS = 10
TREND_POINTS = 30

# Producer publishing behaviour: retries and backoff for the topic sink.
PUBLISH_RETRIES = 5
PUBLISH_BACKOFF_MS = 1000
