"""Performance analytics for app marketing channels."""
