"""Structured Streaming jobs over landed feed files.

Every job reads a folder in which Parquet files land (one or more per
trigger), keeps its progress in a checkpoint folder and can be stopped and
started again at any point. Jobs that maintain a table write one partition per
micro-batch, so a micro-batch replayed after a stop replaces its own rows.
"""
