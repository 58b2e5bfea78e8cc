"""DataFrame-to-DataFrame transformations that the jobs compose."""
