"""hirelens: recommendation and personalised search for a job board, as Spark jobs.

Every operator takes and returns DataFrames, so a whole table of users or
search requests is answered in one distributed plan.  Subpackages:

* ``functions``  column expressions (rating schemes, word splitting, facet filters, score scaling)
* ``sources``    table loaders, file formats and publishing sinks
* ``operators``  the building blocks: event windows, taste profiles, postings and search,
                 pair counts, recommendation lists, features, matrix factorisation, vectors
* ``plans``      the user-facing pipelines: personalised search, feeds, explanations, training
* ``streaming``  Structured Streaming intake and state
* ``jobs``       one function per named job, taking ``(spark, table_dir)``
"""

__version__ = "0.1.0"
