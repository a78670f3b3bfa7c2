"""Simple listings and aggregations that also serve as starting points for new reports."""
