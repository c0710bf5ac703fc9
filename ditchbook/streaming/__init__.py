"""Structured Streaming jobs.

Each job ingests new files from ``data_dir``, updates tables in ``output_dir``, checkpoints to
``progress_dir`` and returns its result once all available input is processed. When restarted with
the same directories, it resumes without losing or duplicating rows.

Rows can arrive up to a year late and must not be dropped, so no job uses a watermark. Results do
not depend on micro-batch boundaries or arrival order.
"""
