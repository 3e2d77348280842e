"""Accident analysis jobs that combine operators with the aviation configuration.

Each analysis has a ``run(spark, source, out_dir)`` that reads its input, overwrites its output
directories under ``out_dir``, and returns a :class:`~.outputs.JobResult`.
"""
