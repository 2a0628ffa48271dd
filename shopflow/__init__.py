"""shopflow: shop activity analytics on Spark.

The package turns a shop's raw app logs and its order database's change feed
into the tables and reports an operations dashboard needs: daily active
devices, order value by day and hour, coupon-abuse alerts, a wide sale table
and keyword search over it.  Every operator is a DataFrame -> DataFrame
function built from Spark SQL expressions, so batch jobs and Structured
Streaming jobs share the same code.

Layout:

* ``sources``   - table loaders, replay staging and idempotent sinks
* ``functions`` - column expressions (JSON fields, UTC time, masking, tokens)
* ``operators`` - the data work, grouped by subject
* ``plans``     - named queries: read the tables under a folder, run operators
* ``streaming`` - continuous jobs taking input, output and checkpoint locations
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
