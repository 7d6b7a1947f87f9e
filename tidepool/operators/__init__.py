"""DataFrame-in, DataFrame-out operators that the jobs are built from."""
