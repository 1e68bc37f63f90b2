"""Data generation plans: settings, scenarios, table sizes, seeds and column expressions."""
