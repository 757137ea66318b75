"""civicrank: rank city areas by public-record indicators with Spark.

The package turns three raw public-record feeds (tap-water lead and copper
tests, ambulance dispatches, property-value notices) into one comparable
score per area, an area being a (zip, borough) pair.

Layout:

* ``functions``  - column expressions for validating and normalising text.
* ``sources``    - readers for the stored tables and the raw CSV feed lines,
                   and sinks that write tables and CSV folders safely.
* ``operators``  - DataFrame-in, DataFrame-out building blocks: cleaning,
                   aggregation, profiling and scoring.
* ``plans``      - ready-made jobs over a data folder, one per report.
* ``streaming``  - Structured Streaming versions of the jobs that must stay
                   current while the feeds arrive.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
