"""snapdock: snapshot ingestion and its analytics on Apache Spark.

Remote tables served as Apache Arrow streams become Spark DataFrames: their catalog,
their typed rows, landed copies kept current in batch or streaming jobs, and the
operational history of the service that delivers them.
"""

__version__ = "0.1.0"
