"""lodestar: location-request and task-dependency analytics on Spark.

Two families of jobs share this package:

* geo: clean located requests, label each with its nearest point of interest
  (POI), summarise distances per POI and turn densities into popularity scores;
* tasks: read task lists and prerequisite relations, find all shortest paths
  between start and goal tasks, and expand them into run orders.

Every operator takes and returns DataFrames; ``lodestar.plans`` wires them to
tables in a folder, and ``lodestar.streaming`` runs the request side as
Structured Streaming queries.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
