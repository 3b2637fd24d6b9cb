"""tidemark: keyed time-series jobs on Spark.

FX price conversion through a tolerance-bounded as-of join, gap-aware rolling
standard deviations put on an hourly grid, and data-quality checks that return
the offending rows, all as DataFrame functions that Spark plans and runs.
"""
