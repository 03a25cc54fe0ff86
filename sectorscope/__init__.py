"""sectorscope: attribute code-hosting user profiles to industrial sectors and countries on Spark.

The library matches free-text profile fields and email domains against dictionary tables, corrects
and supplements country assignments, merges sector and country results into one row per login under
key and row-count checks, and reports coverage.  Every operator is a lazy DataFrame transformation;
only functions named ``assert_*``, ``write_*`` or ``run_*`` trigger Spark jobs.

Sub-packages:

* ``sources``    -- Parquet and CSV readers/writers, resumable part-wise runs, versioned tables.
* ``functions``  -- Column-returning helpers (text normalization, predicates, casts).
* ``operators``  -- DataFrame -> DataFrame building blocks (phrase and domain matching, collapse,
                    de-duplication, checks, sampling, heavy hitters, connected components).
* ``plans``      -- the pipelines built from operators (sectors, countries, merge, report, change feed).
* ``streaming``  -- Structured Streaming jobs over the profile change feed.
* ``jobs``       -- ready-made jobs taking ``(spark, tables_dir)``, one per supported query.
"""

__version__ = "0.1.0"
