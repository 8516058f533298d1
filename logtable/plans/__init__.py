"""Named jobs over topic captures and reference tables.

Each job takes ``(spark, base)``, where ``base`` is the folder holding the
input tables as ``<name>.parquet``, and returns its result DataFrame. Jobs
that publish or persist also have a ``run_*`` form taking explicit paths.
"""
