"""Order payment status and latency analytics."""
