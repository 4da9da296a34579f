"""sewercast: wastewater and hospital surveillance analytics on Spark.

The package cleans raw laboratory and hospital census feeds, maps treatment
plants to counties, builds population-weighted county and statewide
concentration series, prepares per-county model inputs, and slices model
draws into forecast, nowcast and diagnostic tables.  Every step is a function
over Spark DataFrames so that all counties run together in one job.
"""

__version__ = "0.1.0"
