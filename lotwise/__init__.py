"""lotwise: perishable-inventory markdown analytics on Spark.

The library finds stock that is likely to expire before it sells, estimates
run rates, days of inventory and sell-through, recommends margin-aware
markdowns, applies exemptions, restrictions and price floors, and publishes
time-slotted promotion feeds per sales region.

Layout:

* ``functions``  - Column helpers (rounding, safe division, time arithmetic).
* ``operators``  - pure ``DataFrame -> DataFrame`` domain steps.
* ``sources``    - declared schemas, table readers and publishing sinks.
* ``plans``      - jobs that read a folder of source tables and run the steps.
* ``streaming``  - Structured Streaming ingestion of the order-line feed.
"""

from lotwise.config import RunClock, DEFAULT_AS_OF

__all__ = ["RunClock", "DEFAULT_AS_OF"]
