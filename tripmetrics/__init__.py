"""Trip analytics on Spark.

Demand, supply, shortages, driver utilization, fares, cancellations, surge,
origin-destination flows, chart datasets and hourly demand forecasts for an
on-demand ride service, built as DataFrame-to-DataFrame functions over the
trip, driver-status, zone and context tables.

Sub-packages:

* ``sources``   typed table readers, loaders and stored-table writers
* ``functions`` column expressions shared by the operators
* ``operators`` the analytics themselves (DataFrame in, DataFrame out)
* ``plans``     named jobs that read a folder of tables and run an operator
* ``streaming`` incremental versions of the ingest and rollup jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
