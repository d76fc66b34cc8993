"""DataFrame-in, DataFrame-out operators of the pipeline and of the serving queries."""
