"""Order synchronisation and reconciliation on Spark.

The package turns landed ERP replies (one row per HTTP reply) into item,
sales-order and work-order tables.  Every operation is a function from
DataFrames to DataFrames; nothing loops over keys on the driver.

Sub-packages:

* ``functions``  - column expressions (key normalisation, JSON members, rules)
* ``sources``    - table schemas, readers, versioned writers and sinks
* ``operators``  - parsing, reconciliation, work-order and report operators
* ``plans``      - whole sync pipelines and the named query entry points
* ``streaming``  - Structured Streaming versions of the incremental jobs
"""

from ordersync.config import SyncConfig

__all__ = ["SyncConfig"]
