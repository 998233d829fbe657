"""layerwise: a Spark-native raw → silver → gold pipeline for flat survey-style tables.

The package is organised by what the code does:

- ``sources``    reading and writing tables, CSV export lines and stored results
- ``functions``  column expressions shared by many jobs (rounding, names, timestamps, NaN)
- ``operators``  schema-generic DataFrame operators: ordering, cleaning, quality rules,
                 profiling, star modelling, analytics, approximations and models
- ``plans``      the student-habit survey configured as concrete jobs over those operators
- ``streaming``  Structured Streaming jobs over arriving export files and survey rows

Every job is a function from DataFrames (or table paths) to a DataFrame; nothing passes whole
tables through the Spark driver.
"""

__version__ = "0.1.0"
