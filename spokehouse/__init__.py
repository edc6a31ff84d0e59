"""spokehouse: a sales warehouse on Spark.

Raw CRM and ERP extracts are loaded into a bronze layer, cleansed into a
silver layer and modelled as a gold star schema (customers, products and
sales).  Reports, trends, rankings and data-quality checks run as DataFrame
transforms over those layers.

Sub-packages:

* ``sources``   -- reading the six raw extracts and quarantining bad rows.
* ``functions`` -- column expressions (code mappings, date parsing, integer
  arithmetic with the warehouse's truncation rules, percentage text).
* ``operators`` -- reusable DataFrame transforms (latest row per key, dense
  surrogate keys, skew-aware lookups, measures by dimension, period trends).
* ``plans``     -- the warehouse jobs and reports, one function per report.
* ``streaming`` -- incremental ingestion: streamed sales lines and merged
  customer batches.
"""

__version__ = "0.1.0"
