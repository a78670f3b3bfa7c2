"""Jobs that apply the change log and incoming purchases to stored tables.

Inputs are never modified: changed tables are published together to the warehouse at ``output``.
Statements have sequential semantics but are evaluated with joins and aggregations over the whole log.
"""
