"""Revenue, product, customer and market basket analytics on the cleaned shop tables."""
