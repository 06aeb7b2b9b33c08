"""Named jobs over a lake folder.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds the lake's input
tables (``chart_entries``, ``chart_store``, ``landing_files`` as Parquet), and returns
a DataFrame.  They compose the operators of :mod:`chartlake.operators`.
"""
