"""reviewlens: app-store review analytics as Spark DataFrame jobs.

The package turns landed store records into a clean review table, enriches
reviews with a lexicon sentiment score and keyword themes, extracts TF-IDF
keywords per bank, loads a small bank/review warehouse and produces the report
tables behind the usual insight charts.

Layout:

* ``sources``    - readers and writers (Parquet tables, CSV datasets, JSON dump
  lines, the warehouse tables).
* ``functions``  - reusable ``Column`` builders (rounding, dates, text classes).
* ``operators``  - ``DataFrame -> DataFrame`` building blocks.
* ``plans``      - end-to-end jobs over a folder of input tables; every public
  function there takes ``(spark, tables_dir)`` and returns a DataFrame.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
