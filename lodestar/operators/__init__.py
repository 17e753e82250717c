"""DataFrame-to-DataFrame operators of the geo and task jobs."""
