"""Read CSV files with headers into named string columns, preserving file order."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
)

from careworth.functions.csv_text import csv_fields, csv_value_at
from careworth.operators.projection import with_columns_no_pushdown
from careworth.operators.staging import stage, stage_with_metrics
from careworth.sources.csv_records import (
    LayoutError,
    extract_records,
    merge_record_fragments,
    read_lines,
    resolve_splits,
)
from careworth.sources.file_order import assign_row_numbers_by_run
from careworth.sources.storage import StoredFile, list_files

# Spark reader and writer options for standard CSV with a header. By default, Spark uses backslash
# as the escape character and drops a quoted NUL, which it treats as escaping that character.
RFC_4180_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}


def require_headers(path: str, header: Iterable[str], required: Iterable[str]) -> None:
    """Raise a ``LayoutError`` listing any required columns missing from the header."""
    missing = sorted(set(required) - set(header))
    if missing:
        raise LayoutError(f"{path} lacks the required columns: {', '.join(missing)}")


@dataclass(frozen=True)
class CsvFiles:
    """A CSV file, or a directory of part files that all start with the same header."""

    spark: SparkSession
    files: list[StoredFile]
    header: tuple[str, ...]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> CsvFiles:
        """List the files and read the header without loading the records."""
        files = list_files(spark, path)
        if not files:
            raise FileNotFoundError(f"There is no CSV file at {path}")
        files = [file for file in files if file.size] or files
        lines_df = spark.read.text(files[0].path, lineSep="\n").filter(
            r"value NOT IN ('', '\r')"
        )
        line_limit = 4
        while True:
            first_lines = lines_df.head(line_limit)
            reader = csv.reader(f"{line.value}\n" for line in first_lines)
            header = next(reader, [])
            if reader.line_num < line_limit:
                return cls(spark, files, tuple(header))
            line_limit *= 4

    def read(
        self, positions: Mapping[str, int], keep: Column | None = None
    ) -> DataFrame:
        """Read the columns in ``positions`` (name to header index) for records matching ``keep``.

        Only the selected data is staged, with a 1-based ``row_no``. Empty and missing fields are
        null. Records may end in LF or CRLF, a quote opens a quoted field only at the field's start,
        and only a file's first record is its header. Files of any size are read in splits under
        the same rules. Each file is scanned once, unless one of its splits needs reparsing.

        Raises:
            LayoutError: the part files have different headers, or a quote is never closed.
        """
        lines_df = read_lines(self.spark, [file.path for file in self.files])
        parsed_df, metrics = stage_with_metrics(
            _parse_records(extract_records(lines_df), positions, keep),
            summaries=collect_set("_summary"),
        )
        splits = resolve_splits(metrics["summaries"])
        if splits_to_reparse := [split for split in splits if not split.is_cut]:
            parsed_df = parsed_df.filter(
                ~col("_split").isin([split.split for split in splits_to_reparse])
            )
            parsed_df = parsed_df.union(
                stage(
                    _parse_records(
                        extract_records(lines_df, splits_to_reparse), positions, keep
                    )
                )
            )
        df = parsed_df.filter("_piece IS NULL AND _summary IS NULL")
        df = df.withColumn("_is_joined", lit(False))
        if any(split.continues is not None for split in splits):
            merged_df = merge_record_fragments(
                parsed_df.filter("_piece IS NOT NULL").select("_piece.*")
            )
            merged_df = stage(_parse_records(merged_df, positions, keep))
            df = df.union(merged_df.withColumn("_is_joined", lit(True)))
        ranks = {split.split: rank for rank, split in enumerate(splits)}
        df = df.drop("_piece", "_summary")
        return assign_row_numbers_by_run(
            df, ["_split", "_is_joined"], lambda run: (ranks[run[0]], run[1])
        )


def _parse_records(
    records_df: DataFrame, positions: Mapping[str, int], keep: Column | None
) -> DataFrame:
    """Parse and filter records, passing through fragments (``_piece``) and split summaries."""
    records_df = records_df.withColumn(
        "record", expr(r"if(endswith(text, '\r'), left(text, length(text) - 1), text)")
    )
    parsed_df = with_columns_no_pushdown(
        records_df, {"fields": csv_fields("record")}
    ).select(
        *(
            csv_value_at("fields", position).alias(name)
            for name, position in positions.items()
        ),
        col("split").alias("_split"),
        expr(
            "nvl2(piece_of, struct(split, block, is_header, text, piece_of), NULL) AS _piece"
        ),
        col("summary").alias("_summary"),
        expr("NOT is_header AND record <> '' AS _is_data"),
    )
    matches_filter = col("_is_data") & (lit(True) if keep is None else keep)
    filtered_df = parsed_df.filter(
        isnotnull("_piece") | isnotnull("_summary") | matches_filter
    )
    return filtered_df.drop("_is_data").withColumn("_id", monotonically_increasing_id())
