"""tarmac: airline punctuality analytics on Spark.

The package turns raw flight reports into cleaned tables, delay reports,
data-quality checks, late-departure models and streaming jobs.  Every
operator is a plain function over DataFrames (``DataFrame -> DataFrame`` or
``Column -> Column``) so Catalyst sees one declarative plan; the caller owns
the SparkSession.

Layout:

* ``tarmac.sources``   - declared schemas, table readers, CSV report I/O.
* ``tarmac.functions`` - column expressions (hour parsing, labels, groups).
* ``tarmac.operators`` - cleaning, reports, profiling, revisions, sketches.
* ``tarmac.models``    - feature stages, classifiers, metrics, persistence.
* ``tarmac.plans``     - end-to-end batch jobs built from the operators.
* ``tarmac.streaming`` - Structured Streaming versions of the jobs.
* ``tarmac.queries``   - named queries taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
