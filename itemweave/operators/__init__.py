"""DataFrame operators: basket cleaning, support counting, candidates, vertical indexes."""
