"""thermoflow: temperature-sensor monitoring on Spark.

Decodes JSON readings and alerts landed from message topics, grades readings
by severity, raises instant and windowed alerts (in batch and as Structured
Streaming jobs), keeps replay-safe archives and builds the tables a monitoring
dashboard serves.  Every operator is a ``DataFrame -> DataFrame`` function
built from Spark SQL expressions, so Catalyst plans the whole pipeline.
"""

from thermoflow.rules import AlertRules, DEFAULT_RULES

__all__ = ["AlertRules", "DEFAULT_RULES"]
