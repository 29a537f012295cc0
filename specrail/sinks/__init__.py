"""Writers for job targets, and the tables of batches that loads and streams keep."""
