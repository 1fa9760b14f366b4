"""Tests for reading and writing CSV files, using synthetic, deliberately malformed lines."""

from __future__ import annotations

import pytest

from millwright.sources.csv_files import (
    parse_feed,
    read_csv,
    read_exported_csv,
    read_lines,
    stream_csv,
    write_csv,
)
from millwright.sources.schemas import (
    BOOLEAN,
    CSV_LINES_SCHEMA,
    DOUBLE,
    FEED_SCHEMAS,
    INT,
    TEXT,
    TIMESTAMP,
    schema_of,
)
from tests.awkward_plant import NOTES
from tests.samples import at, make_df, sort_rows, values

STOCK_SCHEMA = schema_of(item=TEXT, pieces=INT, on_order=BOOLEAN)


def test_malformed_field_becomes_null_without_dropping_row(spark, tmp_path):
    lines = [
        "ITEM,other,header",
        '"belt, long",3,True',
        " pin ,12 pcs,yes",
        "seal",
        '"",1,false,x',
    ]
    (tmp_path / "stock.csv").write_text(
        "\r\n".join([*lines, "", "  "]), encoding="utf-8"
    )
    assert values(read_csv(spark, str(tmp_path), STOCK_SCHEMA)) == [
        (None, 1, False),
        (" pin ", None, None),
        ("belt, long", 3, True),
        ("seal", None, None),
    ]


@pytest.mark.parametrize(("sep", "escape"), [(",", '"'), ("|", "\\")])
def test_readers_keep_leading_fields_of_very_wide_lines(spark, tmp_path, sep, escape):
    note = f'5" pin{sep * 30_000}'
    wide_line = sep.join(
        ['"' + note.replace('"', escape + '"') + '"', "3", "true", *["x"] * 100_000]
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "stock.csv").write_text(
        "\n".join([wide_line, "before", wide_line, f"after{sep}1"])
    )
    expected = [(note, 3, True), ("after", 1, None), ("before", None, None)]
    source_path = str(tmp_path / "in")
    sink_path = str(tmp_path / "copy")
    assert (
        values(read_csv(spark, source_path, STOCK_SCHEMA, sep=sep, escape=escape))
        == expected
    )

    writer = stream_csv(
        spark, source_path, STOCK_SCHEMA, sep=sep, escape=escape
    ).writeStream
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", f"{sink_path}-progress"
    )
    writer.start(sink_path).awaitTermination()
    assert values(spark.read.parquet(sink_path)) == expected


@pytest.mark.parametrize("feed", FEED_SCHEMAS)
def test_parse_feed_keeps_leading_fields_of_very_wide_lines(spark, feed):
    lines_df = make_df(
        spark, CSV_LINES_SCHEMA, [("a.csv", 2, feed, '"a,b",c' + ",7" * 100_000)]
    )
    [row] = values(parse_feed(lines_df, feed))
    assert row[:3] == ("a,b", "c", "7") and row[-1] in ("7", 7)


def test_reads_file_glob_or_nested_directory(spark, tmp_path):
    (tmp_path / "late").mkdir()
    for name in ("a.csv", "b.csv", "late/c.csv"):
        (tmp_path / name).write_text(f"item,pieces,on_order\n{name},1,true\n")
    for path, expected_count in {"a.csv": 1, "*.csv": 2, "": 3}.items():
        assert (
            read_csv(spark, str(tmp_path / path), STOCK_SCHEMA).count()
            == expected_count
        )


def test_strict_header_rejects_swapped_columns(spark, tmp_path):
    (tmp_path / "stock.csv").write_text("pieces,item,on_order\n3,belt,true\n")
    assert values(read_csv(spark, str(tmp_path), STOCK_SCHEMA)) == [("3", None, True)]
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), STOCK_SCHEMA, strict_header=True).collect()


@pytest.mark.parametrize(("max_files", "files"), [(1, 1), (2, 2), (0, 4)])
def test_csv_export_round_trips(spark, configure, tmp_path, max_files, files):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    schema = schema_of(note=TEXT, taken=TIMESTAMP, value=DOUBLE)
    rows = [(note, at("08:00:00.123456"), 0.1 + 0.2) for note in [*NOTES, None]] * 5
    write_csv(make_df(spark, schema, rows).repartition(4), str(tmp_path), max_files)
    file_contents = [
        path.read_text(encoding="utf-8") for path in tmp_path.glob("*.csv")
    ]
    assert [text.split("\n")[0] for text in file_contents] == [
        "note,taken,value"
    ] * files
    assert values(read_exported_csv(spark, str(tmp_path), schema)) == sort_rows(rows)


def test_preserves_line_numbers_across_input_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 500)
    lines_by_file = {
        "long.csv": [f"line {n}" if n % 7 else "" for n in range(1, 400)],
        "short.csv": ["x"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    actual = values(read_lines(spark, str(tmp_path), "events"))
    assert [(path.rsplit("/")[-1], *rest) for path, *rest in actual] == [
        (name, line_number, "events", line)
        for name, lines in lines_by_file.items()
        for line_number, line in enumerate(lines, 1)
    ]
