"""Relational building blocks shared by the jobs: merges, diffs, validation, lookups, graphs."""
