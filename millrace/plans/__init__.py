"""Configuration-driven flows and expressions."""
