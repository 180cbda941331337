"""Structured Streaming versions of the log jobs.

Every job reads its source with ``readStream`` and a declared schema, keeps
progress in a checkpoint folder, and writes through ``foreachBatch`` into a
parts table where batch ``n`` always rewrites part ``n``: a batch replayed
after a failure replaces its own output instead of adding to it, which makes
each sink exactly-once on restart.
"""
