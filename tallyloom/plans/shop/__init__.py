"""Shop transaction reports on purchases, returns and customers."""
