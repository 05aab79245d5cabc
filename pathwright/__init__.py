"""pathwright: incremental batch pipelines for storefront clickstream and commerce data on Spark.

Subpackages:

- ``functions``: Column-level building blocks (text, money, dates, flags, nested items).
- ``operators``: DataFrame-to-DataFrame steps (session windows, virtual views, journeys, schema).
- ``sources``: reading and writing raw feeds, CSV exports, the day-partitioned lake and the warehouse.
- ``plans``: the reports and jobs built from the pieces above.
- ``streaming``: continuously maintained versions of some jobs.
"""

__version__ = "0.1.0"
