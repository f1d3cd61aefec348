"""tillpoint: retail sales and loyalty analytics on Spark DataFrames.

The library turns a point-of-sale receipt feed, a loyalty chat-bot event log,
pre-order payloads and weather polls into clean tables and reports: revenue and
profit, store and cashier rankings, category mix, ABC curves, basket pairs,
cross-sell, RFM segments and cohorts, loyalty visits, rewards and redemptions,
feedback alerts, menus and pre-order routing, and an hourly weather log.

Layout:

* ``tillpoint.sources``   -- declared schemas, table readers, feed parsers, sinks.
* ``tillpoint.functions`` -- Column expressions (time parsing, phones, rounding,
  weather codes, keyword categories) reused by the operators.
* ``tillpoint.operators`` -- DataFrame-to-DataFrame operators grouped by domain.
* ``tillpoint.plans``     -- end-to-end jobs ``(spark, tables_dir) -> DataFrame``
  that read the input tables and compose operators.
* ``tillpoint.streaming`` -- Structured Streaming jobs with checkpoints.
"""

__version__ = "0.1.0"
