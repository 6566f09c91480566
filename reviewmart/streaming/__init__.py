"""Streaming jobs that incrementally update warehouse tables as feed files arrive.

Reviews arrive up to ten years late and none may be dropped, so there are no watermarks and state
never expires. State that grows with review volume is therefore stored in compressed, queryable
warehouse tables rather than in executor memory. Each micro-batch scans the state table's key
columns for its own keys, then appends to the table or rewrites only the files with matching keys.

Results are independent of file order and micro-batch boundaries.
"""
