"""A Spark data warehouse for taxi trips and weather observations."""

__version__ = "0.1.0"
