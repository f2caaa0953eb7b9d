"""Python kernels that run on executors, each over a bounded amount of data."""

from __future__ import annotations

import hashlib
import sys
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from itertools import chain, groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _RecordTooLongError(Exception):
    """Raised when an incomplete CSV record exceeds the per-task buffer limit."""


@dataclass
class _SplitSummary:
    """Metadata for a CSV split, covering both possible initial quote states.

    Attributes:
        split: the ID of the split's first line.
        opens, stays: whether the split ends inside a quoted field when it starts outside or
            inside one, respectively.
        closes: whether a record continued from an earlier split ends in this one.
        filled_hash: hash of the first non-empty line, ignoring quotes and carriage returns.
        is_cut: whether all lines were assembled into records.
    """

    file: str
    block: int
    split: int
    size: int = 0
    opens: bool = False
    stays: bool = True
    closes: bool = False
    filled_hash: str | None = None
    is_cut: bool = True

    def add(self, lines: pa.RecordBatch) -> pa.RecordBatch:
        """Update the summary with the next batch of lines and return the batch unchanged."""
        self.size += pc.sum(pc.binary_length(lines["text"])).as_py() + len(lines)
        self.opens = bool(_ends_inside_quotes(lines, self.opens)[-1])
        self.stays = bool(_ends_inside_quotes(lines, self.stays)[-1])
        self.closes |= lines["stays"].false_count > 0
        if (
            self.filled_hash is None
            and (line_index := _first_non_empty_index(lines["text"])) >= 0
        ):
            text = lines["text"].cast(pa.binary())[line_index].as_py()
            self.filled_hash = hashlib.sha256(text.translate(None, b'"\r')).hexdigest()
        return lines


def cut_splits(
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    starts: Mapping[tuple[str, int], tuple[int, bool, int | None]],
    most_bytes: float,
) -> Iterator[pa.RecordBatch]:
    """Yield the records of each CSV split, followed by a ``summary`` row for that split.

    Args:
        starts: maps ``(file, block)`` to the split's ID, whether it contains the header, and the
            split whose record it continues. Unlisted splits are assumed to start at a record
            boundary, or with the header if they are the first in their file.
        most_bytes: stop assembling a split's records once an incomplete record exceeds this size.
    """
    for split_key, split_batches in groupby(_rebatch_by_split(batches), _get_split_key):
        first_batch = next(split_batches)
        summary = _SplitSummary(*split_key, first_batch["line"][0].as_py())
        split_id, has_header, continued_from = starts.get(
            split_key, (summary.split, not summary.block, None)
        )
        lines = map(summary.add, chain([first_batch], split_batches))
        try:
            for texts, is_incomplete in join_continued_lines(
                lines, continued_from is not None, most_bytes
            ):
                header_index = _first_non_empty_index(texts) if has_header else -1
                origin_split_ids = np.full(
                    len(texts), split_id if is_incomplete else -1
                )
                if continued_from is not None:
                    origin_split_ids[0] = continued_from
                columns = {
                    "split": np.full(len(texts), split_id),
                    "block": np.full(len(texts), summary.block),
                    "is_header": np.arange(len(texts)) == header_index,
                    "text": texts,
                    "piece_of": pa.array(origin_split_ids, mask=origin_split_ids < 0),
                    "summary": pa.nulls(len(texts), schema.field("summary").type),
                }
                yield pa.record_batch(columns, schema)
                has_header, continued_from = has_header and header_index < 0, None
        except _RecordTooLongError:
            summary.is_cut = False
            for batch in split_batches:
                summary.add(batch)
        yield pa.RecordBatch.from_pylist(
            [{"split": split_id, "summary": asdict(summary)}], schema
        )


def _rebatch_by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches at split boundaries so that no batch spans multiple splits."""
    for batch in batches:
        key_changes = [
            pc.not_equal(batch[name][1:], batch[name][:-1])
            for name in ("file", "block")
        ]
        offsets = (
            np.flatnonzero(pc.or_(*key_changes).to_numpy(zero_copy_only=False)) + 1
        )
        yield from (
            batch[start:end] for start, end in pairwise([0, *offsets, len(batch)])
        )


def _get_split_key(lines: pa.RecordBatch) -> tuple[str, int]:
    return lines["file"][0].as_py(), lines["block"][0].as_py()


def _first_non_empty_index(texts: pa.Array) -> int:
    """Return the index of the first non-empty line, or -1 if there is none."""
    return pc.is_in(texts, pa.array(["", "\r"], texts.type)).index(False).as_py()


def join_continued_lines(
    batches: Iterator[pa.RecordBatch], starts_in_quotes: bool, most_bytes: float
) -> Iterator[tuple[pa.Array, bool]]:
    """Assemble CSV records by joining each line that ends inside a quoted field to the next.

    Yields ``(record_texts, is_incomplete)`` in order. Only the split's last record can be
    incomplete, in which case it is yielded on its own.
    """
    buffer = []
    for lines in batches:
        in_quotes = _ends_inside_quotes(lines, starts_in_quotes)
        texts = lines["text"]
        record_ends = np.flatnonzero(~in_quotes) + 1
        starts_in_quotes = in_quotes[-1]
        if not buffer and not in_quotes.any():
            yield texts, False
        elif len(record_ends):
            offsets = np.r_[0, record_ends + sum(map(len, buffer))]
            records = pa.ListArray.from_arrays(
                offsets, pa.concat_arrays([*buffer, texts])
            )
            yield pc.binary_join(records, pa.scalar("\n", texts.type)), False
            buffer = [texts[record_ends[-1] :]] if starts_in_quotes else []
        else:
            buffer.append(texts)
            if sum(chunk.nbytes for chunk in buffer) > most_bytes:
                raise _RecordTooLongError
    if buffer:
        record = pa.ListArray.from_arrays(
            [0, sum(map(len, buffer))], pa.concat_arrays(buffer)
        )
        yield pc.binary_join(record, pa.scalar("\n", buffer[0].type)), True


def _ends_inside_quotes(lines: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return a boolean mask of the lines that end inside a quoted field.

    A line's result is its ``opens`` flag if it starts outside quotes, or ``stays`` if inside.
    """
    opens, stays = (
        lines[name].to_numpy(zero_copy_only=False) for name in ("opens", "stays")
    )
    # Each line preserves the quote state, toggles it, or resets it to a fixed value.
    toggle_parity = np.logical_xor.accumulate(opens & ~stays)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays, np.arange(len(lines)), -1)
    )
    return toggle_parity ^ np.where(
        last_reset >= 0, (opens ^ toggle_parity)[last_reset], starts_in_quotes
    )


def merge_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label the connected components of a partition's edges using union-find."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edges in batches:
        for source, target in zip(edges["source"], edges["target"]):
            parent[find_root(source)] = find_root(target)
    if parent:
        yield pd.DataFrame(
            {"node": list(parent), "component": [find_root(node) for node in parent]}
        )


def sweep_tile(points: pd.DataFrame) -> pd.DataFrame:
    """Assign Pareto tiers within a tile and emit boundary points for its two successors.

    The tile's own points arrive with tier 0. The rest are boundary points from preceding tiles and
    already have a tier. In ascending cost order, a point is dominated by every tier whose best
    merit so far exceeds its own.
    """
    points = points.sort_values(["cost", "merit"], ignore_index=True)
    is_local = points["tier"] == 0
    best_neg_merits, tiers = [], []
    for neg_merit, known_tier in zip(
        (-points["merit"]).tolist(), points["tier"].tolist()
    ):
        dominating_tier = bisect_left(best_neg_merits, neg_merit)
        tier = known_tier or dominating_tier + 1
        best_neg_merits[dominating_tier:tier] = [neg_merit] * (tier - dominating_tier)
        tiers.append(tier)
    points["tier"] = tiers

    sorted_by_merit = points.sort_values("merit", ascending=False)
    return pd.concat(
        [
            points[is_local].assign(settled=True),
            _propagate_tile_boundary(sorted_by_merit, towards="cost", along="merit"),
            _propagate_tile_boundary(points, towards="merit", along="cost"),
        ]
    )


def _propagate_tile_boundary(
    sorted_points: pd.DataFrame, towards: str, along: str
) -> pd.DataFrame:
    """Route each tier's best point to the next tile on the ``towards`` axis.

    ``sorted_points`` must be ordered best first on the ``along`` axis. Points from earlier bands
    dominate the entire next tile, so tiers below their highest tier are dropped.
    """
    boundary = sorted_points.drop_duplicates("tier")
    in_earlier_band = sorted_points[f"{along}_band"] < sorted_points[f"{along}_tile"]
    if in_earlier_band.any():
        boundary = boundary[
            boundary["tier"] >= sorted_points["tier"][in_earlier_band].max()
        ]
    boundary = boundary.assign(**{f"{towards}_tile": boundary[f"{towards}_tile"] + 1})
    return boundary[boundary[f"{towards}_tile"] < boundary["bands"]]
