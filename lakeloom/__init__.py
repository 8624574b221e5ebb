"""lakeloom: a retail lakehouse on Apache Spark.

Raw retail feeds land as files; lakeloom streams and batch-loads them into
bronze tables, types and de-duplicates them into silver tables, joins them
into one gold sales view and serves dashboard summaries from it.  The same
building blocks (sources, sinks, operators, column functions and streams)
are usable on their own.

Sub-packages:

* ``functions``  column expressions (dates, money, text, user functions)
* ``sources``    readers and writers for tables, landing files, CSV and JSON
* ``operators``  relational, de-duplication, profiling, sampling, ML, generators
* ``plans``      the medallion stages and the reports built on them
* ``streaming``  Structured Streaming stages with checkpoints kept beside tables
"""

from lakeloom.session import get_session, scratch_dir

__all__ = ["get_session", "scratch_dir"]
