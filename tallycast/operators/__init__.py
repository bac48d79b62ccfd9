"""DataFrame-to-DataFrame transformations. I/O is handled by the jobs."""
