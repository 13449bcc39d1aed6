"""Structured Streaming jobs that consume a lender's feeds.

Each job stores its checkpoint and output tables in ``out_dir``. When restarted on the same folder,
it resumes from the checkpoint without losing or duplicating rows.

Forms and outcomes can arrive arbitrarily late, so a watermark could never evict state. State is
therefore kept in Parquet tables, at a cost of a few bytes per key, rather than in a state store
that would grow without bound on the executors.
"""
