"""Item popularity and recommendations."""
