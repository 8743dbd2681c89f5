"""DataFrame -> DataFrame transforms: splitting, cleaning, quality, profiling, scoring, reporting."""
