"""Predictive models trained on the shop's historical data and evaluated on held-out data."""
