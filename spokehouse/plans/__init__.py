"""Warehouse jobs and reports.

``warehouse`` loads and publishes the layers; ``reports``, ``trends``,
``segments``, ``scorecards``, ``checks`` and ``profile`` hold the reports,
each a function of ``(spark, source_dir)`` built on a pure transform of
DataFrames.  ``sql`` holds reference SQL stating what each report returns.
"""
