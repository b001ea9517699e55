"""kestrel: batch and streaming data jobs written with the Spark DataFrame API.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
transforms), ``sources`` (readers and sinks), ``streaming`` (checkpointed
Structured Streaming pipelines) and ``plans`` (table-level jobs taking a
session and a data folder).
"""

__version__ = "0.1.0"
