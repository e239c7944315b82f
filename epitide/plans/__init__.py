"""Read-only queries over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

The files in `sql/` contain the equivalent plain SQL queries; see `epitide.statements`.
"""
