"""Enrollment trend reports: headline figures, trends by period, season,
region, demographics and school type, volatility and growth distribution."""

__all__ = [
           
           
           
           ]
