"""Archives: many shards, equal files for equal input, and odd pages."""

from __future__ import annotations

from pyarrow import fs

from climetric.llm import warc
from climetric.session import job_dir

SCHEMA = "page_id long, url string, html string, refers_to string, shard int"


def _files(folder):
    store, root = warc._open(folder)
    found = [f for f in store.get_file_info(fs.FileSelector(root)) if f.path.endswith(".gz")]
    return {f.base_name: store.open_input_stream(f.path, compression=None).read() for f in found}


def test_equal_pages_make_equal_files_in_many_shards(spark):
    rows = [(i * 37, f"https://example.org/{i}", f"<p>{i % 300}</p>" * (200 + i % 50), "x", 1) for i in range(3000)]
    folders = [job_dir(spark, "archives") for _ in range(2)]
    for folder, parts in zip(folders, (3, 7)):
        warc.write_archives(spark.createDataFrame(rows[::-1] if parts == 3 else rows, SCHEMA).repartition(parts), folder, shard_bytes=500_000)
    one, two = map(_files, folders)
    assert one == two and len({name[:12] for name in one}) > 1
    records = warc.read_archives(spark, folders[0])
    assert records.rdd.getNumPartitions() == len(one)
    payload = {i: html.encode() for i, _, html, _, _ in rows}
    keeper = {html: i for i, html in sorted(payload.items())}
    got = {r["page_id"]: (r["refers_to"], r["payload"]) for r in records.collect()}
    assert got == {i: (None, html) if keeper[html] == i else (keeper[html], None) for i, html in payload.items()}


def test_odd_pages(spark):
    big = "y" * 2000
    rows = [(1, None, None, "", 0), (2, "u", big, "", 0), (2, "u", big, "", 0), (3, "u", big, "", 0), (3, "u", "other", "", 0), (None, "u", "z", "", 0),
            (-9, "u", "z", "", 0), (2 ** 62, "u", "z", "", 0)]
    folder = job_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), folder)
    got = sorted((r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"]) for r in warc.read_archives(spark, folder).collect())
    assert sorted(got, key=str) == sorted([(-9, "response", None, 1), (1, "response", None, 0), (2, "revisit", 3, 2000), (2, "revisit", 3, 2000),
                                           (3, "response", None, 2000), (3, "response", None, 5), (2 ** 62, "response", None, 1)], key=str)


def test_no_pages(spark):
    folder = job_dir(spark, "archives")
    assert warc.write_archives(spark.createDataFrame([], SCHEMA), folder).count() == 0
    assert warc.read_archives(spark, folder).count() == 0
