"""Split CSV files into records in parallel, regardless of individual file size.

Quoted fields may contain line breaks, so whether a line starts a record depends on all preceding
lines, and Spark's CSV reader processes each such file in a single task. However, a line needs only
two bits of state: whether a quoted field is open before it (the quote state), and whether that
field will be closed properly. Each line preserves, toggles or overwrites the quote state, and so
does each block of lines. The first pass aggregates these transitions per block, which lets the
second pass process every block independently.

A field that is never closed properly corrupts only the line that opened it. Subsequent lines are
parsed as separate records.

A *lines* DataFrame has a ``text`` column, an ordering defined by ``file_name``, ``block`` and
``line``, and the file size in ``file_bytes``. If the size is null, the file's last line is treated
as unterminated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reviewmart.functions.csv_records import ends_inside_quotes, is_record
from reviewmart.operators.frames import with_pushdown_barrier
from reviewmart.sources.scratch import save

_BLOCK_KEYS = ["file_name", "block"]
_BYTE_ORDER_MARK = "\ufeff"
_CHUNKS_PER_RANGE = 1024


def split_records(lines: DataFrame) -> DataFrame:
    """Group lines into CSV records, flagging malformed ones as ``broken`` and skipping empty lines."""
    lines = _with_quote_transitions(lines)
    fragments = save(
        _pieces(lines.join(_compute_block_context(lines), _BLOCK_KEYS))
    ).rows

    # Piece 0 continues the last record of an earlier block, so it gets the same record position.
    blocks = fragments.groupBy(*_BLOCK_KEYS).agg(F.max("piece").alias("last_piece"))
    record_offset = F.coalesce(
        F.sum("last_piece").over(_preceding_rows_window(["file_name"], "block")),
        F.lit(0),
    )
    # Broadcast the offsets (one row per block). Without the hint, the planner's size estimate
    # would cause a shuffle of all the text.
    numbered = fragments.join(
        F.broadcast(blocks.withColumn("begun", record_offset)), _BLOCK_KEYS
    ).withColumn("record_pos", F.expr("begun + piece - 1"))
    is_boundary = F.expr("piece = 0 OR piece = last_piece")
    boundary_records = (
        numbered.filter(is_boundary)
        .groupBy("file_name", "record_pos")
        .agg(_concat_in_order("\n", "block"))
    )
    return (
        numbered.filter(~is_boundary)
        .select(*boundary_records.columns)
        .union(boundary_records)
        .select(
            F.monotonically_increasing_id().alias("record_id"),
            "file_name",
            "record_pos",
            _strip_trailing_cr(F.col("text")).alias("record_text"),
        )
        .withColumn("broken", ~is_record(F.col("record_text")))
    )


def split_chunks_into_lines(
    chunks: DataFrame, lines_per_block: int = 100_000
) -> DataFrame:
    """Convert uploaded file chunks into lines. Chunk boundaries may fall anywhere in a file."""
    boundary_lines, interiors = _split_boundary_and_interior(chunks)
    interior_lines = interiors.select(
        "file_name", "line", F.posexplode(F.split("text", "\n")).alias("step", "text")
    )
    lines = boundary_lines.union(
        interior_lines.selectExpr("file_name", "line + step", "text")
    )
    block_expr = f"line div {lines_per_block} AS block"
    return save(
        lines.selectExpr(
            "file_name", block_expr, "line", "text", "CAST(NULL AS long) AS file_bytes"
        )
    ).rows


def reassemble_chunk_text(chunks: DataFrame) -> DataFrame:
    """Reassemble chunks into rows that parse like the uploaded files when each is written with a line feed.

    Each ``text`` contains one or more complete lines, starting at ``line``.
    """
    boundary_lines, interiors = _split_boundary_and_interior(chunks)
    return (
        _normalize_line_endings(save(boundary_lines).rows)
        .select(interiors.columns)
        .union(interiors)
    )


def _split_boundary_and_interior(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines at chunk boundaries and the chunk interiors, both as ``(file_name, line, text)``.

    Only boundary lines need reassembly. A chunk's interior lines stay in a single string.
    """
    order_cols = ["chunk_pos", "chunk_id"]
    range_keys = ["file_name", "stretch"]
    chunk_parts = chunks.filter("chunk_text IS NOT NULL").selectExpr(
        "file_name",
        *order_cols,
        f"chunk_pos div {_CHUNKS_PER_RANGE} AS stretch",
        r"octet_length(chunk_text) - octet_length(replace(chunk_text, '\n')) AS ends",
        r"substring_index(chunk_text, '\n', 1) AS head",
        r"substring_index(chunk_text, '\n', -1) AS tail",
        "chunk_text",
    )
    interior_text = F.expr(
        "substr(chunk_text, length(head) + 2, length(chunk_text) - length(head) - length(tail) - 2)"
    )
    chunk_parts = chunk_parts.withColumn("body", interior_text).drop("chunk_text")
    range_totals = chunk_parts.groupBy(*range_keys).agg(F.sum("ends").alias("ends"))
    range_offsets = range_totals.select(
        *range_keys,
        F.sum("ends")
        .over(_preceding_rows_window(["file_name"], "stretch"))
        .alias("carried"),
    )
    line_offset = F.zeroifnull("carried") + F.zeroifnull(
        F.sum("ends").over(
            _preceding_rows_window(range_keys, F.struct(*order_cols, "ends"))
        )
    )
    with_offsets = chunk_parts.join(range_offsets, range_keys, "left").withColumn(
        "ended", line_offset
    )

    text = F.col("text")
    has_bom = (F.col("line") == 0) & text.startswith(_BYTE_ORDER_MARK)
    boundary_expr = (
        "stack(2, ended, head, ended + ends, if(ends > 0, tail, NULL)) AS (line, text)"
    )
    boundary_lines = (
        with_offsets.selectExpr("file_name", *order_cols, boundary_expr)
        .filter(text.isNotNull())
        .groupBy("file_name", "line")
        .agg(_concat_in_order("", *order_cols))
        .withColumn("text", F.when(has_bom, F.substr(text, F.lit(2))).otherwise(text))
    )
    return boundary_lines, with_offsets.filter("ends > 1").selectExpr(
        "file_name", "ended + 1 AS line", "body AS text"
    )


def _normalize_line_endings(lines: DataFrame) -> DataFrame:
    """Adjust each file's first and last lines so they parse the same once written with a line feed."""
    text = F.col("text")
    last_lines = lines.groupBy("file_name").agg(
        F.max("line").alias("line"), F.lit(True).alias("unended")
    )
    is_unterminated = F.isnotnull("unended")
    has_extra_bom = (F.col("line") == 0) & text.startswith(_BYTE_ORDER_MARK)
    return (
        lines.join(last_lines, ["file_name", "line"], "left")
        .filter(~is_unterminated | (text != "") | (F.col("line") == 0))
        .withColumn(
            "text",
            F.concat_ws(
                "",
                F.when(has_extra_bom, _BYTE_ORDER_MARK),
                _escape_trailing_cr(text, is_unterminated),
            ),
        )
    )


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Add columns for whether each line ``flips`` or ``sets`` the quote state and ``closes`` an open field.

    ``closes`` is null if the line would leave the field open.
    """
    text = F.col("text")
    continuation = F.concat(F.lit('"'), text)
    with_quote_flags = with_pushdown_barrier(
        lines,
        opens=ends_inside_quotes(text),
        stays_open=ends_inside_quotes(continuation),
        completes=is_record(_strip_trailing_cr(continuation)),
    )
    return with_quote_flags.selectExpr(
        *lines.columns,
        "opens AND completes AS flips",
        "if(if(opens, completes, stays_open), NULL, opens) AS sets",
        "if(stays_open, NULL, completes) AS closes",
    )


def _compute_block_context(lines: DataFrame) -> DataFrame:
    """Compute, per block, whether a field is ``open_at_start``, whether later blocks would close a
    field left open at its end, and its ``unended_line`` if the file ends there without a line terminator.
    """
    flips_since_set = "filter(flip_lines, line -> line > coalesce(set_line, -1))"
    # Any bytes not accounted for by the lines belong to the byte order mark, if present.
    unaccounted_bytes = F.expr(
        "file_bytes - sum(ended_bytes) OVER (PARTITION BY file_name)"
    )
    is_unterminated = ~F.coalesce(
        unaccounted_bytes.isin(0, len(_BYTE_ORDER_MARK.encode())), F.lit(False)
    )
    is_last_block = F.expr("block = max(block) OVER (PARTITION BY file_name)")
    block_transitions = (
        lines.groupBy(*_BLOCK_KEYS, "file_bytes")
        .agg(
            F.expr("max_by(sets, line) FILTER (WHERE sets IS NOT NULL) AS sets"),
            F.expr("max(line) FILTER (WHERE sets IS NOT NULL) AS set_line"),
            F.expr("collect_list(line) FILTER (WHERE flips) AS flip_lines"),
            F.expr("min_by(closes, line) FILTER (WHERE closes IS NOT NULL) AS closes"),
            F.expr("min(line) FILTER (WHERE closes IS NOT NULL) AS closing_line"),
            F.expr("max(line) AS last_line"),
            F.expr(r"max_by(endswith(text, '\r'), line) AS last_has_cr"),
            F.expr("sum(octet_length(text) + 1L) AS ended_bytes"),
        )
        .withColumn("flips", F.expr(f"array_size({flips_since_set}) % 2 = 1"))
        .withColumn(
            "unended_line", F.when(is_last_block & is_unterminated, F.col("last_line"))
        )
        .withColumn(
            "closes",
            F.expr(
                "closes AND NOT (last_has_cr AND (closing_line = unended_line) IS TRUE)"
            ),
        )
    )
    later_blocks_window = _preceding_rows_window(["file_name"], F.desc("block"))
    return _with_quote_state(
        block_transitions,
        _preceding_rows_window(["file_name"], "block"),
        at_first=F.lit(False),
    ).select(
        *_BLOCK_KEYS,
        F.col("open_before").alias("open_at_start"),
        F.last("closes", ignorenulls=True)
        .over(later_blocks_window)
        .alias("closed_later"),
        "unended_line",
    )


def _pieces(lines: DataFrame) -> DataFrame:
    """Concatenate each block's lines into numbered record fragments. All but piece 0 start a record."""
    text = F.col("text")
    is_unterminated = F.col("line").eqNullSafe(F.col("unended_line"))
    closes = F.when(is_unterminated & text.endswith("\r"), False).otherwise(
        F.col("closes")
    )
    closed_in_block = F.last(closes, ignorenulls=True).over(
        Window.partitionBy(*_BLOCK_KEYS).orderBy(F.desc("line"))
    )
    with_lookahead = lines.withColumn(
        "will_close", F.coalesce(closed_in_block, "closed_later", F.lit(False))
    )
    return (
        _with_quote_state(
            with_lookahead,
            _preceding_rows_window(_BLOCK_KEYS, "line"),
            at_first=F.col("open_at_start"),
        )
        .withColumns(
            {
                "begins": F.expr("NOT (open_before AND will_close)"),
                "text": _escape_trailing_cr(text, is_unterminated),
            }
        )
        .filter(~(F.col("begins") & text.isin("", "\r")))
        .withColumn(
            "piece",
            F.count_if("begins").over(Window.partitionBy(*_BLOCK_KEYS).orderBy("line")),
        )
        .groupBy(*_BLOCK_KEYS, "piece")
        .agg(_concat_in_order("\n", "line"))
    )


def _with_quote_state(
    df: DataFrame, preceding_window: WindowSpec, at_first: Column
) -> DataFrame:
    """Add ``open_before``: the last quote state set (initially ``at_first``), toggled by each later flip."""
    odd_flips = F.col("odd_flips")
    last_set = F.last(F.col("sets") != odd_flips, ignorenulls=True).over(
        preceding_window
    )
    return df.withColumn(
        "odd_flips", F.count_if("flips").over(preceding_window) % 2 == 1
    ).withColumn("open_before", F.coalesce(last_set, at_first) != odd_flips)


def _preceding_rows_window(
    partition_cols: list[str], order_col: Column | str
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _concat_in_order(separator: str, *order_cols: str) -> Column:
    sorted_parts = F.sort_array(F.collect_list(F.struct(*order_cols, "text")))
    return F.array_join(sorted_parts["text"], separator).alias("text")


def _escape_trailing_cr(text: Column, is_unterminated: Column) -> Column:
    """Double a CR at the end of a file so it is preserved as data, not stripped as part of a line ending."""
    return F.when(
        is_unterminated & text.endswith("\r"), F.concat(text, F.lit("\r"))
    ).otherwise(text)


def _strip_trailing_cr(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
