"""End-to-end jobs, composed from sources, functions and operators.

Each module offers DataFrame-level functions (frames in, frame out) and ``run_*``
functions taking ``(spark, folder)`` that read the stored tables under ``folder`` and
return the job's result.
"""
