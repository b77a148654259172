"""courtside: basketball statistics analytics as Spark DataFrame jobs.

Sub-packages:

* ``functions`` - column helpers (exact rounding, payload cells, text folding);
* ``sources``   - typed table scans, landed-payload decoding, the versioned store;
* ``operators`` - DataFrame -> DataFrame operators per domain;
* ``plans``     - runnable jobs taking ``(spark, data_dir)``;
* ``streaming`` - incremental loads on Structured Streaming.
"""

__version__ = "0.1.0"
