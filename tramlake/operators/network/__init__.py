"""Stop graph analytics: connectivity, earliest arrival, centrality and walking transfers."""
