"""Halfstar: rating analytics on Apache Spark.

The runnable jobs are in :mod:`halfstar.plans` and :mod:`halfstar.streaming`. They are built from
:mod:`halfstar.sources`, :mod:`halfstar.functions`, :mod:`halfstar.operators` and
:mod:`halfstar.models`, which work on any DataFrame, and persist their results with
:mod:`halfstar.storage`.
"""

__version__ = "0.1.0"
