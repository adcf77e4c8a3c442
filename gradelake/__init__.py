"""Spark-native KPI and data-quality engine for student-performance records.

Operators (``gradelake.operators``) are plain DataFrame functions; jobs and
queries (``gradelake.plans``) wire them to tables; ``gradelake.streaming``
keeps tables current from a stream of staged records.
"""

__version__ = "0.1.0"
