"""Tests for reading CSV files with differing headers and line endings. All test data is synthetic."""

from __future__ import annotations

import pytest

from nearbite.sources.csv_files import read_first_header, read_csv

SCHEMA = {"latitude": "double", "longitude": "double", "name": "string"}


@pytest.mark.parametrize(
    ("index", "number"),
    [("", ""), (",", "0,"), ('"",', '"0",')],
    ids=["none", "bare", "quoted"],
)
def test_each_file_is_parsed_with_its_own_header_or_rejected(
    spark, tmp_path, index, number
):
    files = {
        "a.csv": f"{index}name,latitude,longitude\n{number}a,1,2\n",
        "b c.csv": f"{index}name,longitude,latitude\n{number}b,2,1\n",
        "c.csv": f"{index}longitude,latitude,city,name\r\n{number}2,1,x,c\r\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    assert sorted(read_csv(spark, str(tmp_path), SCHEMA).collect()) == [
        (1, 2, name) for name in "abc"
    ]
    for pattern in ("[ab]*", "*"):
        with pytest.raises(
            Exception,
            match="different headers|header does not conform|CSV header is not equal",
        ):
            read_csv(spark, str(tmp_path / pattern)).collect()
    with pytest.raises(Exception, match="header does not conform"):
        read_first_header(spark, str(tmp_path / "a.csv")).read(
            spark.read, str(tmp_path / "b c.csv"), SCHEMA
        ).collect()


@pytest.mark.parametrize(
    "header", ["name,latitude,longitude", '\ufeff"name","latitude","longitude"']
)
@pytest.mark.parametrize("schema", [SCHEMA, None], ids=["declared", "inferred"])
def test_preserves_quoted_newlines_with_crlf_line_endings(
    spark, tmp_path, header, schema
):
    (tmp_path / "a.csv").write_bytes(
        f'{header}\r\n"a\r\nb\nc\r",1.5,"2.5"\r\n\r\n"",,\r\nlast,1,2'.encode()
    )
    rows = read_csv(spark, str(tmp_path), schema).select(*SCHEMA).collect()
    assert rows == [(1.5, 2.5, "a\r\nb\nc\r"), (None, None, None), (1, 2, "last")]


def test_same_header_option_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,latitude,longitude\na,1,2\n")
    (tmp_path / "b.csv").write_text("name,longitude,latitude\nb,2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), SCHEMA, same_header=True).collect()
