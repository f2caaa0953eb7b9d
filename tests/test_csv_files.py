"""Tests for reading CSV files with header validation and row order, whole or in splits."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from careworth.operators.staging import local_table
from careworth.session import settings_applied
from careworth.sources import csv_records
from careworth.sources.csv_files import CsvFiles, LayoutError
from careworth.sources.sinks import overwrite_csv
from tests.scanning import count_input_records

HEADER = ["", "Name", "Note"]
COLUMN_POSITIONS = {"id": 0, "name": 1, "note": 2}
SINGLE_LINE_VALUES = [
    "plain",
    " padded ",
    "a,b",
    'say "hi"',
    "back\\",
    "#hash",
    "é医",
    None,
]
MULTILINE_VALUES = [
    *SINGLE_LINE_VALUES,
    "two\nlines",
    "windows\r\nbreak",
    '\n"\n\n',
    "Name,Note\n",
]


@pytest.fixture(params=["128m", "700"], ids=["whole", "in splits"])
def split_size(request, spark):
    with settings_applied(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield request.param


def make_records(values, count=200):
    return [
        [f"{n:04}", values[n % len(values)], values[n // 3 % len(values)]]
        for n in range(count)
    ]


def write(path, records, header=HEADER, encoding="utf-8", **dialect):
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, **dialect).writerows([header, *records])


def read(spark, path, positions=COLUMN_POSITIONS, keep=None):
    rows = (
        CsvFiles.open(spark, str(path))
        .read(positions, keep)
        .orderBy("row_no")
        .collect()
    )
    assert [row.row_no for row in rows] == list(range(1, len(rows) + 1))
    return [list(row[1:]) for row in rows]


@pytest.mark.parametrize(
    "texts", [SINGLE_LINE_VALUES, MULTILINE_VALUES], ids=["one line", "several lines"]
)
@pytest.mark.parametrize(
    "form",
    [
        {"lineterminator": "\n"},
        {"encoding": "utf-8-sig"},
        {"encoding": "utf-8-sig", "quoting": csv.QUOTE_ALL},
    ],
    ids=["LF", "CRLF", "quoted CRLF"],
)
def test_records_round_trip(spark, tmp_path, split_size, texts, form):
    records = make_records(texts)
    write(tmp_path / "one.csv", [*records[:50], [], *records[50:]], **form)
    assert read(spark, tmp_path / "one.csv") == records


@pytest.mark.parametrize(
    "texts", [SINGLE_LINE_VALUES, MULTILINE_VALUES], ids=["one line", "several lines"]
)
def test_large_file_is_read_into_multiple_partitions(
    spark, tmp_path, as_if_large, texts
):
    write(tmp_path / "one.csv", make_records(texts))
    with settings_applied(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        df = CsvFiles.open(spark, f"{tmp_path}/one.csv").read(COLUMN_POSITIONS)
    assert df.select(spark_partition_id()).distinct().count() >= 5


def test_part_files_are_read_in_numeric_order(spark, tmp_path, split_size):
    records = make_records(MULTILINE_VALUES)
    for name, part in {
        "part 9": records[:10],
        "part 10": records[10:],
        "part 11": [],
    }.items():
        write(tmp_path / f"{name}.csv", part)
    (tmp_path / "_SUCCESS").touch()
    filtered = read(spark, tmp_path, {"note": 2, "id": 0}, keep=expr("id <> '0003'"))
    assert filtered == [[note, key] for key, _, note in records if key != "0003"]


@pytest.mark.parametrize(
    "texts", [SINGLE_LINE_VALUES, MULTILINE_VALUES], ids=["one line", "several lines"]
)
def test_rejects_part_file_with_mismatched_header(spark, tmp_path, split_size, texts):
    write(tmp_path / "a.csv", make_records(texts))
    write(tmp_path / "b.csv", make_records(texts), header=["", "Note", "Name"])
    with pytest.raises(LayoutError, match="header"):
        read(spark, tmp_path)


def test_handles_ragged_records_stray_quotes_and_mixed_line_endings(
    spark, tmp_path, split_size
):
    # Synthetic, deliberately malformed data.
    body = '1,5" pipe,x\r\n2,short\r\n3,"two\nlines",y,surplus\n' * 40
    (tmp_path / "odd.csv").write_bytes(f"Id,Name,Name\r\n{body}".encode())
    expected = [
        ["1", '5" pipe', "x"],
        ["2", "short", None],
        ["3", "two\nlines", "y"],
    ] * 40
    assert read(spark, tmp_path / "odd.csv") == expected


def parse_with_python_csv(text, width=3):
    _, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    return [
        [cell or None for cell in (record + [""] * width)[:width]] for record in records
    ]


@pytest.mark.parametrize(
    "header, record",
    [("a,b,c\n", "1,x,TX\r\n"), ("a,b,c\r\n", '1,"a\r",x\r\n'), ("a,b,c\n", "a,b,c\n")],
    ids=["CRLF after LF", "quoted CR", "like the header"],
)
def test_rows_are_independent_of_split_size(
    spark, tmp_path, split_size, header, record
):
    text = header + '0,"two\nlines",x\n' + record * 200
    (tmp_path / "one.csv").write_bytes(text.encode())
    assert read(spark, tmp_path / "one.csv") == parse_with_python_csv(text)


@pytest.mark.parametrize("split", ["128m", "397"], ids=["whole", "in splits"])
def test_random_malformed_files_match_python_csv(spark, tmp_path, split):
    # Synthetic, deliberately malformed data. The last line closes any open quote.
    rng = random.Random(0)
    tokens = ["a", "é ", ",", ",", '"', '""', ',"', '",', "\n", "\r\n"]
    long_field = '0,"' + "one of many lines\n" * 70 + '"\n'
    contents = [
        f'\r\n"two\nlines",b,c\n{long_field}{"".join(rng.choices(tokens, k=2000))}\nx"{line_ending}'
        for line_ending in ("", "\n", "\r\n")
    ]
    for index, text in enumerate(contents):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    settings = {
        "spark.sql.files.maxPartitionBytes": split,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings_applied(spark, settings):
        assert CsvFiles.open(spark, str(tmp_path)).header == ("two\nlines", "b", "c")
        assert read(spark, tmp_path) == [
            row for text in contents for row in parse_with_python_csv(text)
        ]


def test_multiline_file_with_stray_quotes_is_splittable(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        "a,b,c\n" + '1,5" pipe,x\n2,"two\nlines",y\n' * 200
    )
    with settings_applied(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        df = CsvFiles.open(spark, f"{tmp_path}/one.csv").read(COLUMN_POSITIONS)
    assert (
        max(count for _, count in df.groupBy(spark_partition_id()).count().collect())
        < 60
    )
    assert dict(df.groupBy("name").count().collect()) == {
        '5" pipe': 200,
        "two\nlines": 200,
    }


@pytest.mark.parametrize(
    "last_line", ["", '9,5" pipe,x\n'], ids=["never", "much later"]
)
def test_rejects_unclosed_quote(spark, tmp_path, monkeypatch, last_line):
    monkeypatch.setattr(csv_records, "LONGEST_FIELD_BYTES", 1000)
    (tmp_path / "one.csv").write_text(
        'a,b,c\n1,"open,x\n' + "2,plain,y\n" * 400 + last_line
    )
    with settings_applied(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        with pytest.raises(LayoutError, match="not closed"):
            read(spark, tmp_path / "one.csv")


@pytest.mark.parametrize("split", ["128m", "20k"], ids=["whole", "in splits"])
def test_random_text_round_trips(spark, tmp_path, split):
    rng, alphabet = random.Random(0), ' ,""\\\n\r\t#a\0\N{BYTE ORDER MARK}\N{HOSPITAL}'
    values = [
        "".join(rng.choices(alphabet, k=rng.randrange(6))) or None
        for _ in range(20_000)
    ]
    records = [values[start : start + 4] for start in range(0, len(values), 4)]
    df = local_table(spark, records, "a STRING, b STRING, c STRING, d STRING")
    overwrite_csv(
        df.coalesce(2), f"{tmp_path}/out", {name: name for name in df.columns}
    )
    with settings_applied(spark, {"spark.sql.files.maxPartitionBytes": split}):
        assert read(spark, tmp_path / "out", dict(a=0, b=1, c=2, d=3)) == records
        assert read(spark, tmp_path / "out", dict(b=1, d=3)) == [
            row[1::2] for row in records
        ]


def test_gzipped_part_files_round_trip(spark, tmp_path, split_size):
    records = make_records(MULTILINE_VALUES)
    df = local_table(spark, records, "id STRING, name STRING, note STRING")
    partitioned_df = df.repartitionByRange(3, "id").sortWithinPartitions("id")
    overwrite_csv(
        partitioned_df,
        f"{tmp_path}/out",
        dict(zip(COLUMN_POSITIONS, HEADER)),
        compression="gzip",
    )
    assert [part.suffix for part in (tmp_path / "out").glob("part-*")] == [".gz"] * 3
    assert read(spark, tmp_path / "out") == records


@pytest.mark.parametrize(
    "texts, split",
    [(SINGLE_LINE_VALUES, "700"), (MULTILINE_VALUES, "128m")],
    ids=["one line, in splits", "several lines, whole"],
)
def test_each_line_is_read_once(spark, tmp_path, texts, split):
    write(tmp_path / "one.csv", make_records(texts))
    files = CsvFiles.open(spark, f"{tmp_path}/one.csv")
    with settings_applied(spark, {"spark.sql.files.maxPartitionBytes": split}):
        lines_read = count_input_records(
            spark, lambda: files.read(COLUMN_POSITIONS).collect()
        )
    assert lines_read == (tmp_path / "one.csv").read_bytes().count(b"\n")


def test_rereads_only_files_with_a_field_spanning_splits(spark, tmp_path):
    single_line_records = make_records(SINGLE_LINE_VALUES)
    multiline_records = [["1", "line\n" * 400, None]]
    write(tmp_path / "a.csv", single_line_records)
    write(tmp_path / "b and c.csv", multiline_records)
    files = CsvFiles.open(spark, str(tmp_path))
    with settings_applied(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert (
            count_input_records(spark, lambda: files.read(COLUMN_POSITIONS))
            == 201 + 2 * 402
        )
        assert read(spark, tmp_path) == single_line_records + multiline_records


def test_keeps_empty_and_duplicate_records_after_leading_blank_lines(
    spark, tmp_path, split_size
):
    (tmp_path / "a.csv").write_text("\n" * 2000 + "a,b,c\n,,\n1,x,\n1,x,\n")
    (tmp_path / "b.csv").write_text("\n\n")
    (tmp_path / "c.csv").write_text("a,b,c\n")
    (tmp_path / "d.csv").touch()
    assert read(spark, tmp_path) == [[None] * 3, ["1", "x", None], ["1", "x", None]]
    assert [read(spark, tmp_path / f"{name}.csv") for name in "bcd"] == [[], [], []]


def test_record_over_speculative_size_limit_is_read_in_full(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "GUESSED_RECORD_BYTES", 50)
    records = [["1", "a", "b"], ["2", "line\n" * 100, "c"], ["3", "d", "e"]]
    write(tmp_path / "one.csv", records)
    (tmp_path / "open.csv").write_text('a,b,c\n1,"open,x\n' + "2,plain,y\n" * 100)
    with settings_applied(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert read(spark, tmp_path / "one.csv") == records
        with pytest.raises(LayoutError, match="not closed"):
            read(spark, tmp_path / "open.csv")


def test_missing_file_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        CsvFiles.open(spark, f"{tmp_path}/nowhere.csv")
