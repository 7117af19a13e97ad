"""arflow: receivables and customer master-data jobs as composable Spark DataFrame functions.

The package turns general-ledger lines into receivable items and settlements in four currency
views, builds a customer master from two sources with change detection and hierarchy repair,
parses fixed-width statement files, derives due dates from payment terms and an accounting
calendar, and maintains and exports the results incrementally.

Subpackages:
    functions  column expressions (code decoding, dates, text formatting)
    sources    readers and writers (typed tables, delimited and fixed-width text, the master store)
    operators  reusable relational building blocks (merges, diffs, validation, lookups, graphs)
    plans      the jobs themselves, composed from the above
    streaming  Structured Streaming versions of the incremental loads
"""

__all__ = ["config", "schemas", "session"]
