"""tillroll: a Spark-native warehouse for retail invoice lines.

The package turns staged invoice lines into a cleaned layer, an enriched
analytics layer and a star schema (four dimensions and a sales fact), and
answers profiling, validation and business questions over them.  Every
operator is a plain function from DataFrames to a DataFrame, so the whole
chain composes into one Catalyst plan; the few places that must be written
down (layers read by several consumers, dense keys) are materialised through
``checkpoint()`` in the folder the session names in ``spark.checkpoint.dir``.

Sub-packages:

* ``functions``  column expressions shared by all layers (text, money, calendar)
* ``sources``    readers and writers: tables, CSV exports, workbooks, layers
* ``operators``  profiling, cleaning, enrichment, star schema, checks, reports
* ``plans``      the warehouse refresh, incremental merge and audit log
* ``streaming``  Structured Streaming versions of cleaning and monthly totals
"""

__version__ = "0.1.0"
