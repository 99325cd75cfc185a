"""roadpulse: road-congestion analytics on Apache Spark.

Raw speed observations become validated readings with a speed ratio, a
congestion level and a vehicle estimate. From those readings the library
derives the latest state of each location, network-wide indicators,
map-ready markers and a replayable trend. Every transform is a plain
DataFrame -> DataFrame function, so the same code runs in batch jobs and in
Structured Streaming queries.
"""

__version__ = "0.1.0"
