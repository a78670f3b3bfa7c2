"""Data quality checks of exports and raw loads against the model. They report violations without modifying the input."""
