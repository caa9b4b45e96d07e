"""crashlens: traffic-accident analytics on Spark.

Profiles and cleans raw accident tables, ranks hot spots by city, street,
county and map cell, breaks accidents down by time, daylight, weather and
severity, parses raw CSV exports, and keeps live per-city severity counts over
an accident event stream. Every job is a declarative DataFrame or Structured
Streaming plan, so Spark's optimizer prunes columns, pushes filters to the
scan and splits aggregates into partial and final steps.

Packages:

- ``crashlens.sources``: schemas, table readers and writers (CSV, JDBC, events).
- ``crashlens.functions``: column expressions (time parsing, labels, numbers).
- ``crashlens.operators``: reusable DataFrame operators (counts, shares, ranks).
- ``crashlens.plans``: the report, quality, export and model jobs.
- ``crashlens.streaming``: decoding and live aggregation of the event stream.
"""

__version__ = "0.1.0"
