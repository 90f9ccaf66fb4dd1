"""An order warehouse for an online marketplace, built on Spark DataFrames and Structured Streaming."""

__version__ = "0.2.0"
