"""Loading, validation and analytics for chat-and-call services, on PySpark."""

__version__ = "0.1.0"
