"""Column-level helpers: money rounding, calendar attributes and labels."""
