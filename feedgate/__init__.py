"""Validate, gate and curate CSV feeds with Spark.

``functions`` contains column expressions, ``operators`` contains DataFrame transformations, and
``sources`` and ``sinks`` handle all I/O. ``plans``, ``streaming`` and ``reports`` compose them into
batch jobs, streaming jobs and analyses, which ``queries`` runs against the archive tables.
"""

__version__ = "0.1.0"
