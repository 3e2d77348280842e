"""Structured Streaming versions of the jobs with unbounded inputs.

No job uses a watermark: records may arrive years late and duplicate messages weeks later, and
results must still be exact. State is therefore kept in RocksDB rather than on the heap.
"""
