"""Ready-made jobs over a folder of trip tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds
``yellow_trips.parquet`` (typed trips), ``trip_extract.parquet`` (the
all-text export) and ``taxi_zones.parquet`` (the zone dimension), and returns
its result as a DataFrame. Jobs that publish a report or part files write
them to a fresh folder under :func:`farebox.sources.workspace.output_root`
and return the rows as written. Beside each job module, ``*_SQL`` constants
state the same results in plain SQL over those three tables, for checking.
"""
