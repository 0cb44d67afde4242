"""DataFrame-in, DataFrame-out transforms of the estimation workflow."""
