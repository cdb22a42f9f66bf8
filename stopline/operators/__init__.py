"""DataFrame-to-DataFrame transformations of violation records."""
