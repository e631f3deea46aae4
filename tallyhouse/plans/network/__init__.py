"""Graph analysis of payments between customers."""
