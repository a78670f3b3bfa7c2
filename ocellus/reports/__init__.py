"""The chain's standard business reports.

Each report takes an export directory or the model tables, does not deduplicate its input, and returns
sorted rows. An empty report returns a single ``No data`` row, unless ``placeholder`` is false. Sums
with no non-null inputs are null and sort as the largest value; ties are always broken, so the output
is deterministic.
"""

NO_DATA = "No data"
