"""Files read byte for byte, against splitting their bytes in plain Python."""

import io
import os
import random

import pytest

from pairprep import counters
from pairprep.plans.collection import QUARANTINE_SCHEMA, collect_files
from pairprep.sources.raw_files import read_raw_files, stretch_lines
from pairprep.sources.sinks import create_table

# Made-up deliveries: broken UTF-8, byte-order marks and separators that do not end a line.
FILES = {
    "_led.csv": b"\xef\xbb\xbfhead\r\na;b;c;d\n\n",
    "plain.csv": "caf\xe9; x\x0b\x85\rz\r\r\nlast".encode(),
    "latin.csv": "caf\xe9\ncut \xe2".encode("latin-1") + b"\xe2\x82\n\xed\xa0\x80\n\xc0\xaf\nfine\r",
    "empty.csv": b"",
    "feeds.csv": b"\n\n\r\n",
    "sub/_deep.csv": b"x" * 500 + b"\n" + b"y\n" * 300 + b"z" * 90,
}


def expected(content):
    lines = content.split(b"\n")
    for number, line in enumerate(lines if lines[-1] else lines[:-1], 1):
        line = line[:-1] if line.endswith(b"\r") else line
        try:
            yield number, line.decode(), None, None
        except UnicodeDecodeError:
            yield number, None, "invalid UTF-8", line.hex().upper()


@pytest.fixture()
def folder(tmp_path):
    for name, content in FILES.items():
        os.makedirs((tmp_path / "in" / name).parent, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    return str(tmp_path / "in")


@pytest.mark.parametrize("stretch", [64 << 20, 100])
def test_every_byte_is_read(spark, folder, stretch):
    rows = [(n, *line) for n, content in FILES.items() for line in expected(content)]
    found = read_raw_files(spark, folder, stretch).collect()
    def key(row):
        return row[:2]

    assert sorted([(r.path.removeprefix(f"{folder}/"), *r[1:]) for r in found], key=key) == sorted(rows, key=key)


def test_stretches_share_no_line():
    chance = random.Random(2)
    for _ in range(300):
        data = bytes(chance.choices(b"ab\n", [5, 5, chance.randrange(1, 9)], k=chance.randrange(60)))
        size, block, found = chance.randrange(1, 30), chance.randrange(1, 20), []
        for start in range(0, len(data), size):
            stream = io.BytesIO(data)
            stream.seek(max(0, start - 1))
            found += [line for lines in stretch_lines(stream, start, start + size, block) for line in lines]
        lines = data.split(b"\n")
        assert found == (lines if lines[-1] else lines[:-1])


def test_quarantine_and_counters(spark, folder, scratch):
    create_table(spark, "quarantined_lines", QUARANTINE_SCHEMA, scratch)
    try:
        for _ in range(2):  # a second run replaces the rows
            lines = collect_files(spark, folder, "quarantined_lines")
        wrong = lines.where("error is not null").drop("line")
        assert sorted(spark.table("quarantined_lines").collect()) == sorted(wrong.collect())
        assert counters.latest("collect_files") == {"lines_read": lines.count(), "lines_quarantined": 4}
    finally:
        spark.sql("DROP TABLE quarantined_lines")
