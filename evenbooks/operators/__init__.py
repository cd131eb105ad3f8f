"""DataFrame-to-DataFrame transformations. Operators never read or publish tables."""
