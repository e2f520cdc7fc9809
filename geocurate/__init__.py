"""Curation of periodic snapshots of a mining-process registry, as Spark jobs.

A snapshot holds six attribute layers and three polygon layers. The library decides from the run
history whether a snapshot changed, loads and archives its layers, merges the polygon layers,
reports and removes inactive and duplicate rows, repairs invalid polygons and drops Z and M
coordinates, collects column statistics, and refreshes the tables that feed dashboards and maps.

Every operator is a function from DataFrames to a DataFrame, so Catalyst plans each job as a whole.
"""

__version__ = "0.1.0"
