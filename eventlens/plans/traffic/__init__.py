"""Site-wide page views and unique visitors."""
