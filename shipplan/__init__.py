"""shipplan: shipment demand planning on Spark DataFrames.

The package turns a published daily shipment forecast into package demand per
delivery-speed group, measures that speed mix from shipped-item history, and
pivots carrier plan output into a report by carrier, sort code, cut-off time and
day. Everything is expressed with DataFrame operations so that Catalyst can push
filters into the scans and plan the shuffles.

Layout:

- ``functions``: column expressions shared by the operators (labels, keys, dates).
- ``sources``: table readers with declared schemas, file sinks and a JDBC reader.
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: ready-to-run jobs taking ``(spark, root)``, where ``root`` is the
  folder that holds the input tables.
- ``streaming``: Structured Streaming versions of the history and plan jobs.
"""

from shipplan.settings import RunSettings, STANDARD_RUN

__all__ = ["RunSettings", "STANDARD_RUN"]
