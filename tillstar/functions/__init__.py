"""Business rules as Spark SQL expressions.

Each function takes and returns SQL expression strings. These work in `selectExpr`, `where` and plain SQL, and need
only one JVM call, whereas a chain of Column methods needs dozens.
"""
