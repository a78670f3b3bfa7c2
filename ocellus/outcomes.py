"""Outcome codes for loading a row or applying a statement."""

LOADED = "loaded"
APPLIED = "applied"

BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"
ORPHAN = "orphan"
BLOCKED = "blocked"
CLASH = "clash"
