"""DataFrame operators: relational, similarity, graph, records, quality and extraction."""
