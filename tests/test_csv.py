"""Tests for reading and writing CSV. All malformed files here are synthetic."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from backlog_gate.errors import DataCheckError
from backlog_gate.functions.values import MISSING_MARKERS
from backlog_gate.operators.stage_files import parse_stage_files
from backlog_gate.schemas import ISSUE_FIELDS
from backlog_gate.sources.exports import (
    check_export_files,
    parse_export_files,
    raw_issues,
    read_issue_export,
)
from backlog_gate.sources.tables import (
    read_score_table,
    read_stage_table,
    read_table,
    write_stage_table,
)
from backlog_gate.sources.tracker import TABLE_SCHEMAS
from tests.helpers import rows, table

CSV_FRAGMENTS = [
    "a",
    "é",
    "NA",
    " ",
    "\t",
    "\x00",
    "\x01",
    "#",
    "\\",
    "\ufeff",
    '"',
    '""',
    "\n",
    "\r",
]


def parse_csv_reference(
    text: str, num_columns: int | None
) -> tuple[list[list[str]], str | None]:
    """Parse CSV character by character; return the records before the first error and its code."""
    text = text.removeprefix("\ufeff") + "\n"
    records = []
    pos = 0
    while pos < len(text):
        start, record = pos, []
        while not record or text[pos - 1] == ",":
            field = ""
            if text[pos] == '"':
                pos += 1
                while text[pos : pos + 1] != '"' or text[pos + 1] == '"':
                    if pos == len(text):
                        return records, "unclosed_quote"
                    field += text[pos]
                    pos += 2 if text[pos] == '"' else 1
                pos += 1
                if text[pos] not in ",\r\n":
                    return records, "text_after_quote"
            while text[pos] not in ",\r\n":
                field += text[pos]
                pos += 1
            record.append(field)
            pos += 1
        if not text[start:pos].isspace():
            num_columns = num_columns or len(record)
            if any(record[num_columns:]):
                return records, "extra_field"
            records.append(record)
    return records, None


@pytest.fixture(scope="module")
def random_files() -> list[str]:
    rng = random.Random(3)
    fragments = [*CSV_FRAGMENTS, ",", ",", ",", ",,,,", "\r\n", '"a,\r\n"', ',"",']
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(6000)]


def make_export_files_df(spark, texts):
    file_rows = [(i, f"{i}.csv", None, text) for i, text in enumerate(texts)]
    return table(spark, TABLE_SCHEMAS["export_files"], file_rows)


def test_export_records_match_reference_parser(spark, random_files):
    expected = []
    for file_id, text in enumerate(random_files):
        records, error = parse_csv_reference(text, 10)
        for record_no, record in enumerate([] if error else records, 1):
            fields = [
                None if f in MISSING_MARKERS else f for f in (record + [""] * 10)[:10]
            ]
            expected.append((file_id, record_no, *fields))
    assert (
        rows(raw_issues(parse_export_files(make_export_files_df(spark, random_files))))
        == expected
    )


def test_file_checks_match_reference_parser(spark, random_files):
    expected = []
    for file_id, text in enumerate(random_files):
        records, error = parse_csv_reference(text, 10)
        expected.append(
            (file_id, error or "ok", len(records), sum(len(r) < 10 for r in records))
        )
    assert len({status for _, status, *_ in expected}) == 4
    assert (
        rows(
            check_export_files(make_export_files_df(spark, random_files)).drop(
                "file_name"
            )
        )
        == expected
    )


def test_files_with_headers_match_reference_parser(spark, random_files):
    expected = []
    for file_id, text in enumerate(random_files):
        records, error = parse_csv_reference(text, None)
        header, *body = records if records and not error else [[]]
        expected.append((file_id, error is not None, header, body))
    parsed_df = parse_stage_files(make_export_files_df(spark, random_files))
    assert (
        rows(parsed_df.selectExpr("file_id", "fault IS NOT NULL", "header", "records"))
        == expected
    )


@pytest.mark.parametrize(
    "reader", [read_issue_export, read_stage_table, read_score_table]
)
def test_file_readers_match_reference_parser(spark, random_files, tmp_path, reader):
    """Readers raise on each type of parse error and load all valid files from one directory."""
    header, num_columns = ("", 10) if reader is read_issue_export else ("x,y,z\n", 3)
    expected, folders = [], set()
    for file_id, text in enumerate(random_files[:400]):
        records, error = parse_csv_reference(header + text, num_columns)
        folder = tmp_path / (error or "sound")
        if not error or folder not in folders:
            folder.mkdir(exist_ok=True)
            folders.add(folder)
            (folder / f"{file_id}.csv").write_bytes((header + text).encode())
        for record in [] if error else records[bool(header) :]:
            padded = (record + [""] * num_columns)[:num_columns]
            expected.append(
                tuple(None if field in MISSING_MARKERS else field for field in padded)
            )

    with ThreadPoolExecutor() as pool:
        futures = {
            folder.name: pool.submit(reader, spark, str(folder)) for folder in folders
        }
    assert sorted(rows(futures.pop("sound").result()), key=repr) == sorted(
        expected, key=repr
    )
    assert len(futures) == 3
    for error, future in futures.items():
        with pytest.raises(DataCheckError, match=error):
            future.result()


def test_drops_any_number_of_empty_extra_fields(spark):
    files_df = make_export_files_df(spark, ["1,A-1" + ',,""' * 30_000 + "\n2,A-2"])
    assert rows(raw_issues(parse_export_files(files_df)), "issue_key") == [
        ("A-1",),
        ("A-2",),
    ]


def test_large_file_does_not_cause_skew_with_many_input_partitions(spark):
    record = "1,A-1,,,,,,,some text\n"
    files_df = make_export_files_df(spark, [record * 60_000, *[record * 200] * 300])
    files_df = files_df.repartition(3 * spark.sparkContext.defaultParallelism)
    by_partition = (
        parse_export_files(files_df)
        .withColumn("task", F.spark_partition_id())
        .groupBy("task")
    )
    partition_sizes = [size for _, size in by_partition.count().collect()]
    assert sum(partition_sizes) == 120_000
    assert max(partition_sizes) < 2 * 60_000 / spark.sparkContext.defaultParallelism


def test_headers_are_case_sensitive_and_first_duplicate_takes_precedence(
    spark, tmp_path
):
    (tmp_path / "s.csv").write_text(
        "\ufeffreq_id,s,S,s\r\n \nA,1,2,3\rB,4\n", newline=""
    )
    for reader in (read_stage_table, read_score_table, read_table):
        result_df = reader(spark, str(tmp_path / "s.csv"))
        assert result_df.columns[:3] == ["req_id", "s", "S"]
        assert [
            (key, float(s), S and float(S)) for key, s, S, *_ in rows(result_df)
        ] == [
            ("A", 1, 2),
            ("B", 4, None),
        ]


def test_table_files_must_have_matching_headers(spark, tmp_path):
    (tmp_path / "0.csv").write_text(" \n")
    assert read_stage_table(spark, str(tmp_path)).columns == []
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    assert rows(read_stage_table(spark, str(tmp_path))) == [("1", "2")]
    (tmp_path / "2.csv").write_text("b,a\n3,4\n")
    with pytest.raises(DataCheckError, match="other_header"):
        read_stage_table(spark, str(tmp_path))


def test_large_field_is_not_truncated(spark):
    summary = 'He said "no",\r\n' * 100_000
    escaped = summary.replace('"', '""')
    files_df = make_export_files_df(
        spark, [f'1,A-1,,,,,,,"{escaped}"', f'1,A-1,,,,,,,"{escaped}']
    )
    assert rows(raw_issues(parse_export_files(files_df)), "summary") == [(summary,)]
    assert rows(check_export_files(files_df), "status") == [
        ("ok",),
        ("unclosed_quote",),
    ]


def test_strict_reader_applies_same_parsing_rules(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(
        b'1,"a,""b""\nc","ends in \\",NA\n\n \t\ninternal_id,issue_key\n2,,,,,,,,,x,\n'
    )
    export_df = read_issue_export(spark, str(path))
    assert export_df.columns == list(ISSUE_FIELDS)
    assert rows(export_df, *ISSUE_FIELDS[:4], "description") == [
        ("1", 'a,"b"\nc', "ends in \\", None, None),
        ("2", None, None, None, "x"),
        ("internal_id", "issue_key", None, None, None),
    ]


@pytest.mark.parametrize(
    "record",
    [
        "1,,,,,,,,,,eleventh",
        "1,,,,,,,,,,,twelfth",
        '1,"closed"early',
        '1,"never closed\n2,A-2',
    ],
)
def test_strict_reader_raises_on_malformed_record(spark, tmp_path, record):
    (tmp_path / "export.csv").write_text(f"0,A-0\n{record}\n")
    with pytest.raises(DataCheckError, match="export.csv"):
        read_issue_export(spark, str(tmp_path)).collect()


def test_stage_table_round_trips_arbitrary_text(spark, out):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices([*CSV_FRAGMENTS, ","], k=rng.randrange(6)))
        for _ in range(5000)
    ]
    input_df = table(
        spark, "a string, id long, b string", [(t, i, t) for i, t in enumerate(texts)]
    )
    write_stage_table(input_df, out)
    write_stage_table(input_df.repartition(3), out)

    expected_texts = [None if text in MISSING_MARKERS else text for text in texts]
    result_df = read_stage_table(spark, out).selectExpr("bigint(id)", "a", "b")
    assert rows(result_df) == [(i, text, text) for i, text in enumerate(expected_texts)]


def test_array_columns_are_written_as_json(spark, out):
    write_stage_table(
        table(spark, "reasons array<string>", [(["low_S", "high_V"],)]), out
    )
    assert rows(read_stage_table(spark, out)) == [('["low_S","high_V"]',)]


def test_score_schema_is_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "s.csv").write_bytes(
        b"key,n,gap,x.y,odd\r\nA,1,1,0.5,1\r\nB, 2,N/A,1e0,1d\r\n"
    )
    scores_df = read_score_table(spark, str(tmp_path / "s.csv"))
    assert [dtype for _, dtype in scores_df.dtypes] == [
        "string",
        "bigint",
        "double",
        "double",
        "string",
    ]
    assert rows(scores_df) == [("A", 1, 1.0, 0.5, "1"), ("B", 2, None, 1.0, "1d")]


def test_csv_rows_are_numbered_in_file_order(spark, tmp_path: Path):
    folder = tmp_path / "table.csv"
    folder.mkdir()
    (folder / "1.csv").write_text("key\nz\ny\n")
    (folder / "2.csv").write_text("key\nc\na\nb\n")
    assert rows(read_table(spark, str(folder)), "row_no", "key") == list(
        enumerate("zycab", 1)
    )
