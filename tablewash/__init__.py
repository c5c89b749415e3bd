"""tablewash: Spark-native operators that turn messy catalog tables into analysis-ready ones.

The package is organised by kind of work:

* ``sources``   - reading the catalog tables, CSV folders and delivered CSV files.
* ``functions`` - column expressions (white-space stripping, ASCII folding, title case,
  canonical value sets, date parsing) and the two vectorised similarity scorers.
* ``operators`` - schema-independent ``DataFrame -> DataFrame`` steps: filters, deduplication,
  imputation, text normalisation, fuzzy matching, aggregation and profiling.
* ``plans``     - the movie-catalog configuration of those operators: every named query and
  the whole cleaning and analysis jobs.
* ``streaming`` - Structured Streaming jobs over catalog deliveries as they land.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
