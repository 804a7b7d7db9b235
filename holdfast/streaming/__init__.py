"""Streaming jobs that read source files and incrementally update persisted tables.

The logs contain duplicates and rows that arrive weeks late, and no record may be dropped or
double-counted. Watermarks cannot guarantee this, and a state store without a watermark grows
without bound. These jobs therefore keep their state in Parquet tables and merge each micro-batch
into them idempotently.

Each job processes the available files and then returns. Rerunning it with the same ``output_dir``
resumes with newly arrived files, or retries the interrupted batch.
"""
