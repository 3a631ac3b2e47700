"""Read-only data quality checks for the source sheets and the warehouse.

Checks that read both take `source` and `warehouse`. If the two share a location, `warehouse` can be omitted.
"""
