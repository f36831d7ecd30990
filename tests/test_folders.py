"""Folders of export files: the content alone tells the feed, and bad files are set aside."""

from __future__ import annotations

import os
import tempfile

from settlewise.operators import presence
from settlewise.plans import jobs, queries
from settlewise.sources import bundles


def _save(folder: str, name: str, content: bytes) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(content)


def test_folder_import_tells_feeds_and_sets_bad_files_aside(spark, small_dir):
    exports = queries._exports(spark, small_dir).orderBy("file_name").collect()
    folder = tempfile.mkdtemp(prefix="settlewise-folder-")
    expected = {}
    for i, f in enumerate(exports):
        name = f"{'deep/er' if i % 2 else 'x y%20'}/{i}.{'txt' if f.feed != 'cms' else 'xlsx'}"  # names and endings mislead
        _save(folder, name, bytes(f.content))
        expected[name] = f.feed
    book = next(bytes(f.content) for f in exports if f.feed == "gateway")
    text = next(bytes(f.content) for f in exports if f.feed == "cms")
    # Made up: an empty file, half a workbook, other text, text in another encoding, a header in a damaged text.
    bad = {"empty.txt": b"", "half.xlsx": book[: len(book) // 2], "letter.txt": b"Dear all,\n\tsee below", "latin.txt": "é\tü".encode("latin-1")}
    bad["damaged.txt"] = text + b"\xff\xfe"
    for name, content in bad.items():
        _save(folder, name, content)
        expected[name] = None

    out = tempfile.mkdtemp(prefix="settlewise-import-")
    rows = {r.file_name.split(os.path.basename(folder) + "/")[1]: r for r in jobs.import_folder(spark, folder, out).collect()}
    assert {name: r.feed for name, r in rows.items()} == expected
    assert all(r.data_rows == 0 and r.length == len(bad[name]) for name, r in rows.items() if name in bad)
    assert all(r.data_rows > 0 for name, r in rows.items() if name not in bad)
    assert all(r.reason for r in bundles.read_table(spark, out, "set_aside").collect())
    assert bundles.read_table(spark, out, "set_aside").count() == len(bad)

    matched = bundles.read_table(spark, out, "match_status_all").select(*presence.LABELLED_COLUMNS)
    assert sorted(map(repr, matched.collect())) == sorted(map(repr, queries.reconcile_exports(spark, small_dir).collect()))
