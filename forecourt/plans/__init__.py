"""Jobs: each reads its input tables from a data folder, runs the operators, writes
its stage outputs and returns the resulting DataFrame.

Every job takes ``(spark, data_dir)`` and an optional ``out_dir``; without one it
writes under a fresh folder in the session's checkpoint base (shared storage on
a cluster).
"""
