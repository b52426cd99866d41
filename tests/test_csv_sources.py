"""Tests for reading and validating CSV files. The files are synthetic, and most are intentionally malformed."""

import csv
import gzip
import io
import random

import hypothesis
import pytest
from hypothesis import strategies

from screentally.functions.text import MISSING_MARKERS
from screentally.model import SOURCE_FILES
from screentally.session import settings
from screentally.sources import csv_files, csv_lines
from screentally.sources.csv_files import (
    CsvSource,
    SourceError,
    extract,
    validate,
    build_validation_report,
)
from screentally.storage.scratch import materialize
from tests.datasets import INT64_MAX, EDGE_CASE_TEXTS, write_csv_dump
from tests.support import physical_plan

TAG_HEADER = "userId,movieId,tag,timestamp"


def source(spark, folder, name, content=None):
    if content is not None:
        (folder / SOURCE_FILES[name].file_name).write_bytes(content.encode())
    return CsvSource(spark, str(folder), SOURCE_FILES[name])


def collect_rows(csv_source):
    assert csv_source.check().ok, csv_source.check()
    return [tuple(row) for row in csv_source.rows().orderBy("line_no").collect()]


@pytest.mark.parametrize(
    "ending, split_bytes", [("\n", 2**27), ("\r\n", 211), ("\n", 61)]
)
def test_quoted_text_is_preserved_across_input_splits(
    spark, tmp_path, ending, split_bytes
):
    rng = random.Random(split_bytes)
    texts = [text for text in EDGE_CASE_TEXTS if len(text or "") < 100] + [
        "line\n" * 40
    ]
    texts += ["".join(rng.choices('a,"\n\r', k=rng.randint(1, 12))) for _ in range(150)]
    lines, expected = [TAG_HEADER], []
    for user_id, text in enumerate(texts):
        record = io.StringIO()
        csv.writer(record).writerow([user_id, INT64_MAX, text, -user_id])
        line_no = sum(line.count("\n") + 1 for line in lines) + 1
        lines.append(record.getvalue().removesuffix("\r\n"))
        expected.append(
            (
                line_no,
                user_id,
                INT64_MAX,
                None if text in MISSING_MARKERS else text,
                -user_id,
            )
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        assert (
            collect_rows(source(spark, tmp_path, "tags", ending.join(lines) + ending))
            == expected
        )


@hypothesis.settings(max_examples=15, deadline=None, database=None, derandomize=True)
@hypothesis.given(
    strategies.text('a,"\n', min_size=150, max_size=300), strategies.integers(8, 80)
)
def test_record_boundaries_match_sequential_csv_reader(
    spark, tmp_path_factory, body, split_bytes
):
    content = f"header\n{body}."
    lines = content.split("\n")
    reader = csv.reader(io.StringIO(content))
    end_lines = [reader.line_num for _ in reader]
    records = [
        (start + 1, "\n".join(lines[start:end]))
        for start, end in zip(end_lines, end_lines[1:])
    ]
    has_unclosed_quote = len(list(csv.reader(io.StringIO(f"{content}\nmore")))) == len(
        end_lines
    )
    if has_unclosed_quote:
        records[-1] = (end_lines[-2] + 1, lines[end_lines[-2]])

    path = tmp_path_factory.mktemp("records") / "file.csv"
    path.write_text(content)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        actual = csv_lines.read_records(spark, str(path), "header").collect()
    assert sorted(actual) == [record for record in records if record[1]]


def test_quote_in_unquoted_field_does_not_start_multiline_record(spark, tmp_path):
    csv_source = source(
        spark,
        tmp_path,
        "genome_tags",
        'tagId,tag\n1,9" nails\n2,"two\nlines"\n\n3,12" single',
    )
    assert collect_rows(csv_source) == [
        (2, 1, '9" nails'),
        (3, 2, "two\nlines"),
        (6, 3, '12" single'),
    ]


def test_multiline_record_has_no_line_limit(spark, tmp_path):
    text = "a\n" * 100_001
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        csv_source = source(
            spark, tmp_path, "genome_tags", f'tagId,tag\n1,"{text}"\n2,b'
        )
        assert collect_rows(csv_source) == [(2, 1, text), (100_004, 2, "b")]


def test_record_with_unclosed_quote_is_truncated_to_first_line(spark, tmp_path):
    (tmp_path / "part-1.csv").write_text('header\nsound\n"open\n' + "more\n" * 5_000)
    (tmp_path / "part-2.csv").write_text("header\nnext part")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        records_df = csv_lines.read_records(spark, str(tmp_path), "header")
    assert sorted(records_df.collect()) == [
        (2, "sound"),
        (3, '"open'),
        (5_004, "next part"),
    ]


@pytest.mark.parametrize(
    "name, values", [("links", ("7", "7")), ("genome_scores", (7, 7.0))]
)
def test_part_files_with_same_name_in_different_folders_do_not_collide(
    spark, tmp_path, name, values
):
    for week in (1, 2, 10):
        folder = tmp_path / SOURCE_FILES[name].file_name / f"week={week}"
        folder.mkdir(parents=True)
        (folder / "part-0.csv").write_text(
            ",".join(SOURCE_FILES[name].header) + f"\n{week},7,7\n\n"
        )
    rows = [
        (line_no, int(week), *rest)
        for line_no, week, *rest in collect_rows(source(spark, tmp_path, name))
    ]
    assert rows == [(2, 1, *values), (4, 2, *values), (6, 10, *values)]


def test_numeric_file_is_materialized_once_without_shuffling_raw_text(
    spark, tmp_path, no_broadcast, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        csv_lines,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    monkeypatch.setattr(csv_files, "materialize_result", None)
    content = "movieId,tagId,relevance\r\n" + "".join(
        f"{movie_id},1,0.5\r\n" for movie_id in range(300)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert collect_rows(source(spark, tmp_path, "genome_scores", content)) == [
            (n + 2, n, 1, 0.5) for n in range(300)
        ]
    parsed_df, splits_df = materialized_dfs
    assert "Exchange" not in physical_plan(parsed_df) and not {"text", "csv_text"} & {
        *parsed_df.columns,
        *splits_df.columns,
    }


def test_columns_are_resolved_by_name(spark, tmp_path):
    content = '\ufefftimestamp,note,"rating",movieId,userId\n7,"a\nb", 4.5e0 ,"2",NA\n'
    assert collect_rows(source(spark, tmp_path, "ratings", content)) == [
        (2, None, 2, 4.5, 7)
    ]


def test_part_files_are_read_as_one_file_in_natural_sort_order(spark, tmp_path):
    parts_dir = tmp_path / "genome-tags.csv"
    parts_dir.mkdir()
    (parts_dir / "part-10.csv").write_text("tagId,tag\n3,c\n")
    (parts_dir / "part-2.csv.gz").write_bytes(
        gzip.compress(b'tagId,tag\n1,a\n2,"b\nb"\n')
    )
    (parts_dir / "part-3.csv").write_text("tagId,tag\n")
    (parts_dir / "_SUCCESS").write_text("")
    assert collect_rows(source(spark, tmp_path, "genome_tags")) == [
        (2, 1, "a"),
        (3, 2, "b\nb"),
        (5, 3, "c"),
    ]

    (parts_dir / "part-11.csv").write_text("tag,tagId\n4,5\n")
    assert source(spark, tmp_path, "genome_tags").check().status == "malformed"


@pytest.mark.parametrize(
    "record, reason",
    [
        ("1,x7,a,3", "bad_number"),
        ("1,2,a", "field_count"),
        ('1,2,"a"b,3', "quoting"),
        ('1,2,"open,3', "quoting"),
    ],
)
def test_malformed_record_is_reported_with_line_number(spark, tmp_path, record, reason):
    result = source(
        spark,
        tmp_path,
        "tags",
        "\n".join([TAG_HEADER, "1,2,a,3", record, *["1,2,a,3"] * 10]),
    ).check()
    assert (result.status, result.row_count) == ("malformed", None)
    assert f"{reason} on line 3" in result.detail


def test_all_invalid_files_are_reported(spark, empty_data, tmp_path):
    dump_dir = write_csv_dump(empty_data, tmp_path)
    (tmp_path / "tags.csv").unlink()
    (tmp_path / "movies.csv").write_text("movieId,title,Genres\n")
    (tmp_path / "genome-tags.csv").write_text("")
    (tmp_path / "ratings.csv").write_text(
        "userId,movieId,rating,timestamp\n1.5,1,1,1\n"
    )
    (tmp_path / "links.csv").write_text("movieId,imdbId,tmdbId\nx7,1,1\n")

    report = build_validation_report(spark, validate(spark, dump_dir)).collect()
    assert not any(row.usable for row in report)
    assert [(row.file_name, row.status, row.row_count) for row in report] == [
        ("movies.csv", "missing_column", None),
        ("ratings.csv", "malformed", None),
        ("tags.csv", "missing_file", None),
        ("links.csv", "ok", 1),
        ("genome-tags.csv", "missing_column", None),
        ("genome-scores.csv", "ok", 0),
    ]

    with pytest.raises(SourceError) as exc_info:
        extract(spark, dump_dir)
    assert [failure.file_name for failure in exc_info.value.faults] == [
        "movies.csv",
        "tags.csv",
        "genome-tags.csv",
    ]
