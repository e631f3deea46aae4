"""Reports on missing, revised and invalid exchange rates and their impact on totals."""
