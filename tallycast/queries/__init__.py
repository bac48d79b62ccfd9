"""Predefined queries over a directory of the Parquet tables in ``tallycast.sources.tables``.

Each query takes a session and that directory and returns a DataFrame. Queries that run a full job
write its output to a new directory under ``spark.checkpoint.dir``; call the job in
``tallycast.plans`` directly to choose the output directory.
"""
