"""Files read under a supplied schema. All records are made up; some are broken on purpose."""

import datetime as dt
import math

import pytest
from pyspark.sql import types as T

from zonepulse.sources.delimited import read_files_with_schema

SCHEMA = T.StructType().add("id", "long").add("at", "timestamp").add("x", "double").add("note", "string").add("day", "date")
UTC = dt.timezone.utc


def read(spark, folder, *texts, schema=SCHEMA, **options):
    for i, text in enumerate(texts):
        (folder / f"part-{i}.csv").write_bytes(text.encode())
    return read_files_with_schema(spark, str(folder), schema, **options)


def test_values_come_back_exactly(spark, tmp_path):
    notes = ['a, "b"', "two\nlines\r\nand \\ more", "  ", " é漢😀 ", "null", '"']
    quoted = lambda t: '"' + t.replace('"', '""') + '"'
    values = [0.1, 1e-320, -0.0, math.inf, math.nan, 1.7976931348623157e308]
    spelled = ["0.1", "1e-320", "-0.0", "Infinity", "NaN", "1.7976931348623157E308"]
    lines = [f"{i},2024-03-05T12:24:25.12345{i}Z,{x},{quoted(n)},2024-02-29" for i, (x, n) in enumerate(zip(spelled, notes))]
    text = "ID,when,value,text,date\n" + "\n".join(lines) + "\n"
    rows = sorted(read(spark, tmp_path, text, text).collect())
    assert len(rows) == 12
    for i, (x, n) in enumerate(zip(values, notes)):
        for r in rows[2 * i : 2 * i + 2]:
            assert r.id == i and r.note == n and r.day == dt.date(2024, 2, 29)
            assert r.x == x or math.isnan(r.x) and math.isnan(x)
            assert r["at"].astimezone(UTC) == dt.datetime(2024, 3, 5, 12, 24, 25, 123450 + i, tzinfo=UTC)


@pytest.mark.parametrize(
    "record",
    [
        ",2024-03-05T12:00:00Z,1,a,2024-01-01",
        "1,error,1,a,2024-01-01",
        "1,2024-13-05T12:00:00Z,1,a,2024-01-01",
        "1,2024-03-05T12:00:00Z,,a,2024-01-01",
        "1,2024-03-05T12:00:00Z,1d,a,2024-01-01",
        '1,2024-03-05T12:00:00Z,1,"",2024-01-01',
        "1,2024-03-05T12:00:00Z,1,a,2024-02-30",
        "1,2024-03-05T12:00:00Z,1,a",
        "1,2024-03-05T12:00:00Z,1,a,2024-01-01,more",
        "1.5,2024-03-05T12:00:00Z,1,a,2024-01-01",
        "99999999999999999999,2024-03-05T12:00:00Z,1,a,2024-01-01",
    ],
)
def test_a_record_needs_a_readable_value_in_every_column(spark, tmp_path, record):
    good = "2,2024-03-05 12:00:00,1,a,2024-01-01"
    for text in (f"h,h,h,h,h\n{record}\n{good}\n", f"h,h,h,h,h\n{good}\n{record}\n"):
        rows = read(spark, tmp_path, text)
        assert rows.count() == 1 and [r.id for r in rows.collect()] == [2] and rows.select("note").count() == 1


def test_times_without_an_offset_are_utc(spark, tmp_path):
    schema = T.StructType().add("at", "timestamp")
    found = read(spark, tmp_path, "2024-03-05\n2024-03-05 01:00:00\n2024-03-05T03:30:00+02:00\n", schema=schema, header=False)
    hours = sorted(r["at"].astimezone(UTC).hour * 60 + r["at"].astimezone(UTC).minute for r in found.collect())
    assert hours == [0, 60, 90]


def test_missing_paths_and_unfit_schemas_raise(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_files_with_schema(spark, str(tmp_path / "nowhere"), SCHEMA)
    with pytest.raises(ValueError, match="tags"):
        read_files_with_schema(spark, str(tmp_path), T.StructType().add("tags", T.ArrayType(T.StringType())))
