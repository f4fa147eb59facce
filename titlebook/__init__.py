"""Clean, classify and count the results of sports finals with Spark."""

from titlebook.rules import AREAS, BUCKETS, NAMED, NUMBERED, CountLayout, Routes, Rules

__all__ = ["AREAS", "BUCKETS", "NAMED", "NUMBERED", "CountLayout", "Routes", "Rules"]
