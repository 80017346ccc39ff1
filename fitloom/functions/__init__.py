"""Column expressions shared by the operators; all run inside the JVM."""

from fitloom.functions.checks import all_present, any_missing, missing_names, nan_names, null_names
from fitloom.functions.hashing import key_bucket

__all__ = ["all_present", "any_missing", "missing_names", "nan_names", "null_names", "key_bucket"]
