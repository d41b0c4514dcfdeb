"""DataFrame-to-DataFrame operators: cleaning, the star schema, metrics,
quality checks, approximate aggregates, sampling, extract merging, planning
and learning jobs."""
