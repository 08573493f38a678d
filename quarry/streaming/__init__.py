"""Structured Streaming versions of the sensor and report jobs.

Sources are folders of appended files read with ``readStream``; every query
has its own checkpoint, so a restart resumes after the last committed
micro-batch.  Sinks either are Spark's file sink (exactly once through its
commit log) or ``foreachBatch`` writers that replace ``batch_id=N`` folders,
so a retried micro-batch never adds rows twice.
"""
