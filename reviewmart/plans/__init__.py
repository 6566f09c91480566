"""Named queries. Each is a function of a session and a data folder that returns a DataFrame.

A query that writes does so in a new warehouse on scratch storage and never changes its input.
Where SQL can state a query's result, ``<name>.sql`` lies beside it; see :mod:`.registry`.
"""

from datetime import UTC, datetime

# The load time of the named queries, fixed so that their results can be repeated.
LOAD_TIME = datetime(2024, 1, 1, tzinfo=UTC)
