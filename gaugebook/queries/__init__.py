"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries never modify the data directory. Those that write use copies in the shared scratch space.
Each module has a companion ``<module>_sql`` with the equivalent DuckDB SQL, used by the tests.
"""

TOPICS = (
    "imports",
    "planning",
    "files",
    "cleaning",
    "maintenance",
    "steps",
    "audits",
    "weather",
    "meters",
    "estimates",
    "streams",
)
