"""Job-log extraction, transfer analytics and network models for grid workflows, on Spark."""

__version__ = "0.1.0"
