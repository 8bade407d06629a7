"""hourglass: predict and analyse hours played from game reviews on Apache Spark.

The package is organised the way a Spark job is written:

* ``functions``  -- column expressions (word counts, dates, log scale, vectors);
* ``sources``    -- readers and writers (review tables, the literal feed, reports, models);
* ``operators``  -- reusable distributed building blocks (exact order statistics,
  positional splits, moment aggregation, linear solvers, dictionaries, metrics,
  factor scoring);
* ``plans``      -- the analyses themselves, each a function of ``(spark, data_dir)``;
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
