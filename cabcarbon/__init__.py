"""cabcarbon: taxi-trip CO2 emission analytics on Apache Spark.

The library loads monthly yellow and green taxi trip files despite schema
drift, cleans and audits them, attaches vehicle emission factors, derives
per-trip CO2, duration, speed and calendar features, and reports each fleet's
largest trip, its heaviest and lightest hours, weekdays, weeks and months, and
its monthly totals.  Every step is a DataFrame transformation, so Catalyst
plans it and the work spreads over the cluster.
"""

__version__ = "0.1.0"
