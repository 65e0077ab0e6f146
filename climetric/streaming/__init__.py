"""Continuous versions of collection, validation and the monthly and latest-day tables."""
