"""Loads of successive batches into stored targets: full, type 1, type 2, incremental."""
