"""carflow: Spark jobs for a used-car listing service.

Listings arrive as file exports, are published as keyed JSON messages on a
listing log, and feed three continuous price queries (year cost, brand/year
totals, brand/model/year min/max) whose results are themselves logs.  The
package rebuilds that service, plus the audits and analytics a data team runs
around it, as Spark DataFrame and Structured Streaming jobs.

Layout:
    sources/    schemas, table readers, message-log readers and writers
    functions/  column expressions (Java double text, date parsing, codecs)
    operators/  DataFrame -> DataFrame building blocks (batch)
    streaming/  continuous queries, changelog sinks, readers with positions
    plans/      end-to-end jobs taking (spark, tables_dir)
"""

__version__ = "0.1.0"
