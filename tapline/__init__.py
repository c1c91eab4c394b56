"""Transit fare analytics on Spark.

Turns a raw feed of bus tap-in/tap-out records into staged taps, enriched
trips and four published marts (daily ridership, corridor statistics, stop
performance and weekday-hour demand), plus the report queries, data-quality
checks, reshaping, calendar and streaming jobs built on them.  Every job is a
function from DataFrames to a DataFrame, so Catalyst sees one plan per job.
"""

__version__ = "0.1.0"
