"""Repeated loads of text files give the same topics as one plain pass over all files."""

from collections import Counter

import pytest

from keylog.plans import loads
from tests.compare import rows_of

SCHEMA = "file_name string, line_no long, line string"


def made_up_files():
    """Keyed lines of 18 files, made up for the test, with bad lines, repeats and carriage returns."""
    files = {}
    for f in range(18):
        name = f"{('articles', 'users', 'article-reads', 'comments')[f % 4]}-{f:03}.txt"
        lines = [("EOF", "", f"{i % 5}:{f}:{i}\r", ":v", f"k{i}:")[i % 5] for i in range(7 * (f % 3) + 1)]
        files[name] = [(name, i + 1, line) for i, line in enumerate(lines)]
    return files


def test_loads_equal_one_pass(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(loads, "LINES_AT_ONCE", 4)
    files, target = made_up_files(), str(tmp_path / "topics")
    names = sorted(files)
    frame = lambda part: spark.createDataFrame([row for n in part for row in files[n]], SCHEMA).repartition(3)
    assert loads.load_files(frame(names[:7]), target)
    # A load that stops before it is committed leaves rows behind that don't count.
    with monkeypatch.context() as broken:
        broken.setattr(loads, "commit", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loads.load_files(frame(names[5:12]), target)
    assert loads.load_files(frame(names[5:12]), target)
    assert loads.load_files(frame(names[:12]), target) is None
    assert loads.load_files(frame(names), target)

    found = sorted(rows_of(loads.loaded_records(spark, target)), key=lambda r: r[:3])
    expected = Counter()
    for name in names:
        topic = {"articles": "Articles", "users": "Users", "article-reads": "ArticleReads"}.get(name[:-8])
        for _, n, line in files[name]:
            line = line.removesuffix("\r")
            if topic and ":" in line:
                expected[(topic, *line.split(":", 1), name, n)] += 1
    assert Counter((r[0], *r[3:]) for r in found) == expected
    places = {}
    for topic, partition, offset, key, _, name, line in found:
        assert partition in (0, 1, 2) and places.setdefault((topic, key), partition) == partition
        places.setdefault(("order", topic, partition), []).append((offset, name, line))
    for order in (v for k, v in places.items() if k[0] == "order"):
        assert [o for o, _, _ in order] == list(range(len(order)))
        assert [x[1:] for x in order] == sorted(x[1:] for x in order)
    bad = rows_of(loads.rejected_lines(spark, target))
    assert Counter((r[0], r[1]) for r in bad) == Counter((n, i) for n in names if n[:8] != "comments" for _, i, line in files[n] if ":" not in line)
