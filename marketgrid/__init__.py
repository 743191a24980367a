"""marketgrid: daily equity analytics as composable Spark DataFrame jobs.

The package turns landed vendor price deliveries, index membership history,
saved index pages and prediction CSV files into clean bars, returns, point-in-time
universes, truth tables, prediction metrics and rolling-window risk, network and
portfolio analytics.

Layout:

* ``sources``   - readers for the landed tables and parsers for the text they hold
* ``functions`` - column expressions shared by many operators
* ``operators`` - ``DataFrame -> DataFrame`` building blocks
* ``plans``     - complete jobs taking ``(spark, root)``; they read the landed
  tables under ``root``, compose operators and write their sinks
* ``streaming`` - Structured Streaming jobs that keep tables current
"""

__all__ = ["session"]
