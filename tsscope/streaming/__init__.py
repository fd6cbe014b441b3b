"""Structured Streaming jobs over arriving observation deliveries and export files.

Every job reads a folder of Parquet files as a stream, keeps its running
state in the checkpoint folder it is given (so a restart resumes without
loss or double counting) and writes its results to a stored table through
``foreachBatch``.  Writes are upserts keyed by the result key, so replaying a
micro-batch after a failure writes the same rows again and changes nothing.
"""
