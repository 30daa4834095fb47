"""Pure-Python reference implementations of the jobs, using row-by-row processing and all-pairs comparisons."""
