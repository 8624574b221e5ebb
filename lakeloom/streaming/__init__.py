"""Structured Streaming stages.

Every stage is a streaming query whose progress checkpoint lives beside the
table it writes, so a restart resumes where the last committed batch ended.
Sinks are either append-only file tables or ``foreachBatch`` writers that are
idempotent when a batch is replayed after a failure.
"""
