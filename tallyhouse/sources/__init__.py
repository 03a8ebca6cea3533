"""I/O for input files, saved tables, scratch space and databases."""
