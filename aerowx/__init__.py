"""aerowx: flight delay and airport weather analytics on Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (readers and
payload/archive handling), ``sinks`` (landing, stored tables, catalog),
``operators`` (models, reports, checks, analyses), ``plans`` (runnable jobs
over a data folder) and ``streaming`` (incremental loaders).
"""

__version__ = "0.1.0"
