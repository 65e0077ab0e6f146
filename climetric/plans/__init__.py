"""Composite jobs that chain operators, sources and sinks."""
