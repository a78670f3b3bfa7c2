"""Analytics jobs for sales, stock, customers, staff, warranties and prescriptions.

Jobs read the raw exports. Unless a job states otherwise, duplicate rows and returns are included,
null amounts are ignored in sums, and strings are compared exactly.
"""
