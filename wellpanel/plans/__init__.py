"""Built-in jobs that apply operators to the well-being tables in a data directory.

A job is called as ``job(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also
take an ``output_root``, which defaults to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain equivalent reference SQL, which the tests compare the jobs against.
"""
