"""Account attack detection from login events."""
