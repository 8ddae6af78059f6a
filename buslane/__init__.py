"""buslane: bus-operations analytics on Spark.

Reads the route, stop, fleet, trip, head-count and fuel tables a bus
operator's depots deliver, cleans and validates them, publishes typed
tables and builds the operations reports, all as DataFrame jobs.
"""

__version__ = "0.1.0"
