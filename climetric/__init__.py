"""climetric: daily city weather collection, validation and climate analytics on Spark."""

__version__ = "0.1.0"
