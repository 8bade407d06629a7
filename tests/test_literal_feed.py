import gzip

import pytest

from hourglass.sources.literal_feed import LiteralFeed
from hourglass.streaming.jobs import stream_literal_feed

# Made-up feed lines: records, a blank line, a call, a line separator inside a string,
# two escaped halves of one character, a lone half and a truncated record.
GOOD = "{u'username': u'ann', 'hours': ' 2.5 ', 'products': 3, 'page': True, 'early_access': False}"
LINES = [GOOD, "", "dict(a=1)", "{'text': 'a\u2028b\\ud83d\\ude00 \\ud83d'}\r", GOOD, "{'page': 1"]


def _write(path, lines, end="\n"):
    with gzip.open(path, "wb") as f:
        f.write(("\n".join(lines) + end).encode())


@pytest.fixture
def feed(spark, tmp_path):
    spark.dataSource.register(LiteralFeed)
    folder = tmp_path / "feed"
    folder.mkdir()
    _write(folder / "b.gz", LINES)
    (folder / "a.txt").write_text(GOOD)
    (folder / "_unfinished.gz").write_text(GOOD)
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[:2])


def test_batch_read_keeps_places_and_types(spark, feed):
    rows = _rows(spark.read.format("literal_feed").load(str(feed)))
    ann = ("ann", 2.5, 3, None, None, None, None, False, None)
    text = (None,) * 6 + ("a\u2028b\U0001f600 \ufffd", None, None)
    assert rows == [
        ("a.txt", 0, *ann), ("b.gz", 0, *ann), ("b.gz", 3, *text), ("b.gz", 4, *ann)
    ]
    one = spark.read.format("literal_feed").load(f"file:{feed}/b.gz")
    assert _rows(one) == rows[1:]


def test_empty_folder_and_bad_lines(spark, feed, tmp_path):
    (tmp_path / "empty").mkdir()
    assert spark.read.format("literal_feed").load(str(tmp_path / "empty")).count() == 0
    strict = spark.read.format("literal_feed").option("on_error", "fail")
    assert strict.load(str(feed / "a.txt")).count() == 1
    with pytest.raises(Exception, match="b.gz, line 1 does not decode"):
        strict.load(str(feed)).collect()


def test_restarted_stream_reads_only_new_files(spark, feed, tmp_path):
    places = str(tmp_path / "out"), str(tmp_path / "progress")
    first = stream_literal_feed(spark, str(feed), *places)
    assert _rows(first) == _rows(spark.read.format("literal_feed").load(str(feed)))
    # A file whose name sorts first and a repeated file under a new name.
    _write(feed / "0.gz", [GOOD, GOOD], end="")
    _write(feed / "c.gz", LINES)
    for _ in range(2):
        again = stream_literal_feed(spark, str(feed), *places)
        assert _rows(again) == _rows(spark.read.format("literal_feed").load(str(feed)))
    assert again.count() == 9
