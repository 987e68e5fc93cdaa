"""DataFrame-to-DataFrame operators of the water-risk ranking."""
