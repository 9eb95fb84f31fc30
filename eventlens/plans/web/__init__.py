"""Web server access-log analytics by URL, page and IP address."""
