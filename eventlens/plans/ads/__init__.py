"""Ad click analytics: click-fraud rate limiting, province rankings, billing and conversions."""
