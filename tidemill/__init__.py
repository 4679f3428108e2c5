"""PySpark pipelines that build lake tables and reports from a shop's database and its CDC streams."""

__version__ = "0.1.0"
