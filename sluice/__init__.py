"""sluice: batch and streaming data jobs on Spark DataFrames.

Subpackages: ``sources`` and ``sinks`` (I/O), ``functions`` (column
expressions), ``operators`` (multi-step DataFrame operators and job state),
``plans`` (pipelines and reports) and ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
