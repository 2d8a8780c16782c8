"""loadsight: hourly electricity-demand analytics on Spark.

The package turns raw hourly load readings, weather and actual-load payloads,
stored forecasts, training logs, registry events and request telemetry into
clean training rows, features, model fits, forecast analytics, accuracy
metrics and monitoring panels. Every operator takes and returns Spark
DataFrames and stays lazy; the jobs in ``loadsight.plans`` read the stored
tables from a folder and chain the operators.

Layout:
  sources/    declared table schemas, readers, payload parsing, stores
  functions/  column expressions shared by operators (hours, calendar, routes)
  operators/  DataFrame-in, DataFrame-out operators grouped by domain
  plans/      end-to-end jobs over the stored tables, one function per report
  streaming/  Structured Streaming jobs with checkpoints
"""

__all__ = ["session"]
