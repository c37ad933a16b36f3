"""Track insurance proposals through monthly commission closings with Spark."""

__version__ = "0.1.0"
