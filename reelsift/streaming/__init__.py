"""Incremental versions of the batch jobs, on Structured Streaming.

Stateful work (latest value per key, counts per key, deduplication) lives in
Spark's fault-tolerant state store; progress lives in each query's checkpoint
location, so a stopped query resumes where it stopped.  Results are kept in a
keyed table written micro-batch by micro-batch (:mod:`reelsift.streaming.keyed`).
"""
