"""Forecasts of monthly enrollments per division: linear trend, seasonal
decomposition and Holt-Winters smoothing, with insights and scenarios."""

__all__ = [
           ]
