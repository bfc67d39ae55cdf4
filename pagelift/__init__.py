"""Spark jobs that extract data from offset-paginated JSON APIs and validate its completeness."""

__version__ = "0.1.0"
