"""Alerting thresholds and durations."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AlertRules:
    """Stock thresholds of the alerting job; every comparison is strict."""

    critical_above: float = 90.0
    high_above: float = 80.0
    medium_above: float = 70.0
    mean_above: float = 75.0
    ratio_above: float = 0.3
    window: str = "5 minutes"
    watermark: str = "10 minutes"
    alert_levels: tuple[str, ...] = ("CRITICAL", "HIGH")


DEFAULT_RULES = AlertRules()

# Severity labels, most severe first.
SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "NORMAL")

# Dashboard colour of each severity label; other labels have none.
SEVERITY_COLOURS = {
    "CRITICAL": "red",
    "HIGH": "orange",
    "MEDIUM": "yellow",
    "WINDOWED_ALERT": "purple",
    "NORMAL": "green",
}
