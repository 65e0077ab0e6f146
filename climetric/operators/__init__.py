"""DataFrame-to-DataFrame operators over daily city weather."""
