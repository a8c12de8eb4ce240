"""sparklift: campaign-lift measurement on Apache Spark.

Events arrive as topic messages, HTTP batches, CSV uploads and shop order pages. sparklift turns them
into one validated, deduplicated, day-partitioned event table, builds treatment and control cohorts
from it, estimates difference-in-differences lift for every campaign in one distributed pass, and
reports on the results and on the analysis runs that produced them.

Every public function takes and returns Spark DataFrames; nothing pulls event data to the driver.

Packages:
    functions  column expressions shared by the jobs (time parsing, statistics, hashing)
    sources    readers that turn raw inputs into canonical events
    operators  transformations: cohorts, estimators, channel credit, sessions, reports, run state
    sinks      writers for the event table, dead letters, results and summaries
    streaming  Structured Streaming versions of ingestion, metrics, run state and lift
    plans      the named jobs, each a function of (spark, tables_dir)
"""

__version__ = "0.1.0"
