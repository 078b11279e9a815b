"""ratewise: switch-code resolution and place enrichment on Spark.

Landed web pages and scraped listing rows are voted into one billing
locality per switch code, localities are geocoded against a place
gazetteer, and survey measures plus flood, soil and precipitation
covariates are attached before the result is split into keyed tables.
Every operator is a ``DataFrame -> DataFrame`` function.
"""

__version__ = "0.1.0"
