"""Shopper behaviour analytics across sessions and days."""
