"""Feature encoding and MLlib models for play-call analytics."""
