"""Named jobs: each takes ``(spark, data_folder)`` and returns the job's result DataFrame.

A data folder holds the capture tables as Parquet: ``feed_frames``,
``collector_log_lines``, ``segment_files``, ``subscriptions``,
``capabilities`` and ``symbol_aliases``.
"""
