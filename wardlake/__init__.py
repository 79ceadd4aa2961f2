"""A revenue-cycle lakehouse for hospitals, built from plain Spark jobs.

Every job is a function ``job(spark, source, ...) -> DataFrame``. ``source`` is the directory of raw input
tables; jobs that annotate it as ``Source`` also accept an already populated ``Lake``. Jobs that persist
output take a target ``lake``, and create a new one if none is given.
"""

from wardlake.storage.lake import Lake, Source

__all__ = ["Lake", "Source"]
