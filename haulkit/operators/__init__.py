"""DataFrame-in, DataFrame-out operators: the reporting entities of the dispatch,
cycle and extract feed families, and the fleet analytics and checks built on
the same feeds."""
