"""tallyframe: text-counting and delimited-record analytics as Spark DataFrame plans.

Subpackages: ``functions`` (column expressions), ``sources`` and ``sinks`` (reading tables,
text folders and CSV lines; writing text results), ``operators`` (reusable DataFrame operators),
``plans`` (the queries and jobs), ``streaming`` (Structured Streaming jobs). ``catalog.QUERIES``
maps every query name to its function; ``transforms`` offers the building blocks as
``df.transform`` steps; ``python -m tallyframe`` runs queries and jobs from the command line.
"""

__version__ = "0.1.0"
