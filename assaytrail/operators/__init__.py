"""DataFrame-to-DataFrame operators of the results pipeline."""
