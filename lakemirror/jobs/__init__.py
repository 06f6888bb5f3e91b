"""Built-in jobs for the shop dataset.

A job is a function that takes `(spark, data_dir)` and returns a DataFrame. Jobs that persist tables also accept a
`work_dir`: reuse it to resume from an earlier run, or omit it to use a temporary directory.
"""
