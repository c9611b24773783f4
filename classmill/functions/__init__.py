"""Row-level expressions. Functions ending in `_sql` take and return Spark SQL strings.

Large expressions are built as strings because Spark parses them in a single call, whereas every
`Column` operation requires a separate JVM round trip.
"""
