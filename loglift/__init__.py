"""loglift: PySpark jobs for ingesting, checking and delivering network and application logs."""
