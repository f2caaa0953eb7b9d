"""Find CSV record boundaries across input splits, with support for multiline quoted fields.

Whether a line starts inside a quoted field depends on all preceding lines. Few splits start inside
one, so each is parsed speculatively as if it did not. The same pass emits one small summary row per
split with its ending quote state for both possible starting states. Chaining the summaries gives
each split's actual starting state, and only splits where the assumption was wrong are reparsed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from careworth.functions.csv_text import csv_ends_inside_quotes
from careworth.operators.kernels import cut_splits
from careworth.operators.staging import local_table
from careworth.sources.storage import natural_sort_key

# A quoted field spanning whole splits that total more than this is treated as an unbalanced quote.
LONGEST_FIELD_BYTES = 64 * 1024**2
# A wrong starting state or an unbalanced quote can turn all remaining input into a single record.
# Until quotes are known to be balanced, a task buffers at most this much of an incomplete record.
GUESSED_RECORD_BYTES = 1024**2


class LayoutError(ValueError):
    """Raised when a file is missing required columns or cannot be parsed into records."""


class SplitInfo(NamedTuple):
    """Parsing context for an input split, resolved from the preceding splits.

    Attributes:
        split: the split ID, which does not reflect file order.
        has_header: whether the file's header starts in this split.
        continues: if this split starts inside a quoted field, the split where that record began.
        is_cut: whether the speculative parse produced the correct records.
    """

    file: str
    block: int
    split: int
    has_header: bool
    continues: int | None
    is_cut: bool


_RECORD_SCHEMA = """split BIGINT, block BIGINT, is_header BOOLEAN, text STRING, piece_of BIGINT,
              summary STRUCT<file STRING, block BIGINT, split BIGINT, size BIGINT, opens BOOLEAN,
                             stays BOOLEAN, closes BOOLEAN, filled_hash STRING, is_cut BOOLEAN>"""


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read LF-delimited lines as ``text``, with split metadata and end-of-line quote states."""
    return spark.read.text(paths, lineSep="\n").select(
        col("value").alias("text"),
        col("_metadata.file_name").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        csv_ends_inside_quotes("value", starts_inside=False).alias("opens"),
        csv_ends_inside_quotes("value", starts_inside=True).alias("stays"),
    )


def resolve_splits(summaries: Iterable[Row]) -> list[SplitInfo]:
    """Resolve the summaries from ``extract_records`` into one ``SplitInfo`` each, in file order.

    Raises:
        LayoutError: the files have different headers, or a quote is never closed.
    """
    summaries = sorted(
        summaries, key=lambda s: (natural_sort_key(s.file), s.file, s.block)
    )
    by_file = groupby(summaries, key=lambda s: s.file)
    splits = [split for _, group in by_file for split in _resolve_file_splits(group)]
    file_by_header_hash = {
        summary.filled_hash: summary.file
        for summary, split in zip(summaries, splits)
        if split.has_header
    }
    if len(file_by_header_hash) > 1:
        raise LayoutError(
            f"These parts have different headers: {', '.join(file_by_header_hash.values())}"
        )
    return splits


def _resolve_file_splits(summaries: Iterable[Row]) -> Iterator[SplitInfo]:
    """Propagate quote state across one file's splits, tracking where any incomplete record began."""
    start_split = None
    spanned_bytes = 0
    header_pending = True
    for summary in summaries:
        in_quotes = start_split is not None
        has_header = header_pending and summary.filled_hash is not None
        is_valid_parse = (
            summary.is_cut and not in_quotes and not (has_header and summary.block)
        )
        yield SplitInfo(
            summary.file,
            summary.block,
            summary.split,
            has_header,
            start_split,
            is_valid_parse,
        )
        header_pending = header_pending and not has_header
        if in_quotes and not summary.closes:
            spanned_bytes += summary.size
            if spanned_bytes > LONGEST_FIELD_BYTES:
                break
        else:
            ends_in_quotes = summary.stays if in_quotes else summary.opens
            start_split = summary.split if ends_in_quotes else None
            spanned_bytes = 0
    if start_split is not None:
        raise LayoutError(f"{summary.file} has a quoted field that is not closed")


def extract_records(lines_df: DataFrame, splits: Sequence[SplitInfo] = ()) -> DataFrame:
    """Extract each split's records in order, followed by a ``summary`` row, without a shuffle.

    If ``splits`` is given, only those are parsed, using their resolved starting states. Otherwise,
    all splits are parsed speculatively. A record spanning splits yields one fragment per split,
    with ``piece_of`` set to the split where it began. ``piece_of`` is null for complete records.
    """
    start_states = {
        (s.file, s.block): (s.split, s.has_header, s.continues) for s in splits
    }
    if start_states:
        split_keys_df = local_table(
            lines_df.sparkSession, start_states, "file STRING, block BIGINT"
        )
        # Filter on file name so the scan prunes the other files.
        lines_df = lines_df.where(
            col("file").isin(sorted({file for file, _ in start_states}))
        )
        lines_df = lines_df.join(
            broadcast(split_keys_df), ["file", "block"], "left_semi"
        )
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    max_bytes = math.inf if start_states else GUESSED_RECORD_BYTES
    parse_splits = partial(
        cut_splits,
        schema=to_arrow_schema(schema),
        starts=start_states,
        most_bytes=max_bytes,
    )
    return lines_df.withColumn("line", monotonically_increasing_id()).mapInArrow(
        parse_splits, schema
    )


def merge_record_fragments(pieces: DataFrame) -> DataFrame:
    """Merge fragments from ``extract_records`` into complete records with the same columns."""
    text_expr = (
        r"array_join(sort_array(collect_list(struct(block, text))).text, '\n') AS text"
    )
    return (
        pieces.groupBy(col("piece_of").alias("split"))
        .agg(
            F.min("block").alias("block"),
            bool_or("is_header").alias("is_header"),
            expr(text_expr),
        )
        .selectExpr("*", "bigint(NULL) AS piece_of", "NULL AS summary")
    )
