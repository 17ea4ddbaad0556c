"""Graph, rank, ordering and approximation operators (DataFrame in, DataFrame out)."""
