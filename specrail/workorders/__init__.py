"""Jobs over the work-order ingestion tables.

Every job takes a Spark session and the folder holding the tables (one
``<name>.parquet`` per table) and returns a DataFrame. Jobs that write take
their output folders from the session's shared checkpoint folder.
"""
