"""Fraud detection across clicks, accounts and IP addresses."""
