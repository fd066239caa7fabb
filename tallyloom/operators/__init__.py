"""DataFrame operators. Each takes its input first, so it can be chained with ``DataFrame.transform``."""
