"""eduspark: Spark-native analytics for school-system records.

The library turns raw student, school, enrollment, attendance, assessment,
audit and log records into cleaned tables, warehouse dimensions and facts,
dashboard aggregates, statistics, forecasts, model scores and alerts.
Every job is a function that builds a lazy DataFrame plan; Spark decides
how to run it.
"""

__version__ = "0.1.0"
