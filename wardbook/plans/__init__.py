"""Queries and jobs. Each takes `(spark, source, ...)` and returns a DataFrame.

`source` is the path of a store or a mapping of dataset names to DataFrames. Jobs that write also
take a `target` store, which may be the same as the source. Without a target, a job performs a dry
run: it executes in full but writes to scratch space.
"""
