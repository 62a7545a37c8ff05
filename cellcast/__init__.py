"""cellcast: travel-demand analytics and forecasting per map cell and time slot, on Spark.

The package turns observation tables (one row per map cell, day and 15-minute slot) into
profiles, analytics tables, model features, trained regression models and scored tables.
Every job is a DataFrame plan; only scalars and fitted models reach the Spark driver.

Layout:

- ``sources``    reading observation tables, landed CSV lines and CSV files; writing predictions
- ``functions``  column expressions: time-slot rule, geohash centres, category codes, rule score
- ``operators``  DataFrame-to-DataFrame operators: splits, samples, profiles, analytics, features, models
- ``plans``      end-to-end jobs that read tables by path and compose the operators
- ``streaming``  Structured Streaming jobs over landing CSV lines and scenario requests
"""

__version__ = "0.1.0"
