"""Flat-feed decoding and CSV parsing."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
import zipfile

from watchlake.sources import csvtext, feeds
from watchlake.sources.tables import read_table

FILES_SCHEMA = "file_id bigint, dataset string, url string, path string, length bigint, content binary"


def _files(spark, items):
    rows = [(i, "d", "u", p, len(c), bytearray(c)) for i, (p, c) in enumerate(items)]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def test_decompress_and_zip(spark):
    body = b"id,name\n1,A\n"
    files = _files(spark, [("a.csv.gz", gzip.compress(body)), ("b.CSV.BZ2", bz2.compress(body)),
                           ("c.csv", body), ("d.zip", _zip([("sample.csv", b"x\n1\n"), ("targets.simple.csv", body),
                                                            ("README.txt", b"r" * 5000)])),
                           ("e.zip", _zip([("README.txt", b"only text")])), ("f.csv", b"")])
    comp = {r["file_id"]: (r["codec"], bytes(r["content"]), r["length"]) for r in feeds.compressed_scan(files).collect()}
    assert comp[0] == ("gzip", body, len(body)) and comp[1] == ("bzip2", body, len(body))
    assert comp[2] == ("none", body, len(body)) and comp[5] == ("none", b"", 0)
    assert 3 not in comp and 4 not in comp
    zips = {r["file_id"]: (r["member"], bytes(r["content"])) for r in feeds.zip_scan(files).collect()}
    assert zips == {3: ("targets.simple.csv", body)}


def test_nul_scrub_and_encoding(spark):
    latin = "Prénom;Nom\r\nJosé;Müller\r\n".encode("latin-1")
    nul = b'id,name\n1,\x00"A, B"\n2,X\x00Y\n'
    bom = "﻿id,name\n1,é\n".encode("utf-8")
    files = _files(spark, [("l.csv", latin), ("n.csv", nul), ("b.csv", bom), ("e.csv", b"")])
    scrub = {r["file_id"]: (r["nul_count"], bytes(r["content"])) for r in feeds.nul_scrub(files).collect()}
    assert scrub[1] == (2, nul.replace(b"\x00", b""))
    enc = {r["file_id"]: (r["encoding"], r["text"]) for r in feeds.encoding_fallback_scan(files).collect()}
    assert enc[0] == ("ISO-8859-1", latin.decode("latin-1"))
    assert enc[2] == ("UTF-8", bom.decode("utf-8")) and enc[2][1].startswith("﻿")
    assert enc[3] == ("UTF-8", "")
    texts = feeds.encoding_fallback_scan(files)
    cells = {(r["file_id"], r["record_no"], r["col_no"]): r["cell"]
             for r in csvtext.long_cells(csvtext.csv_records(texts)).collect()}
    assert cells[(1, 1, 2)] == "A, B" and cells[(1, 2, 2)] == "XY"
    assert cells[(0, 1, 1)] == "José" and cells[(0, 1, 2)] == "Müller"


def _parse(spark, text):
    texts = spark.createDataFrame([(1, text)], "file_id bigint, text string")
    recs = csvtext.csv_records(texts).orderBy("record_no").collect()
    return recs


def test_dialects_give_same_rows(spark):
    rows = [["id", "name", "note"], ["1", "A, Jr.", 'say "hi"'], ["2", "", "multi\nline"], ["3", "x"]]
    results = []
    for d in (",", ";", "|", "\t"):
        buf = io.StringIO()
        w = csv.writer(buf, delimiter=d, lineterminator="\r\n")
        for r in rows:
            w.writerow(r)
        recs = _parse(spark, buf.getvalue())
        assert recs[0]["delimiter"] == d
        results.append([list(r["cells"]) for r in recs])
    assert all(r == results[0] for r in results)
    assert results[0][2] == ["2", "", "multi\nline"]
    assert results[0][1] == ["1", "A, Jr.", 'say "hi"']


def test_short_long_and_empty_lines(spark):
    text = "a,b,c\n1,2\n\n1,2,3,4\r\n,,\n"
    texts = spark.createDataFrame([(1, text)], "file_id bigint, text string")
    cells = [(r["record_no"], r["col_no"], r["cell"]) for r in
             csvtext.long_cells(csvtext.csv_records(texts)).orderBy("record_no", "col_no").collect()]
    assert cells == [(1, 1, "1"), (1, 2, "2"), (1, 3, None), (2, 1, "1"), (2, 2, "2"), (2, 3, "3"),
                     (3, 1, ""), (3, 2, ""), (3, 3, "")]


def test_parser_matches_python_csv_on_all_feed_files(spark, sf001, odd, data_root):
    import os
    for folder in (sf001, odd, os.path.join(data_root, "sf0.1")):
        files = read_table(spark, folder, "flat_feed_files")
        texts = feeds.encoding_fallback_scan(files).cache()
        recs = csvtext.csv_records(texts).where("record_no is not null")
        got = {(r["file_id"], r["record_no"]): list(r["cells"]) for r in recs.collect()}
        delims = {r["file_id"]: r["delimiter"] for r in recs.where("record_no = 0").collect()}
        want = {}
        for r in texts.collect():
            if r["file_id"] not in delims:
                assert r["text"].strip("\r\n") == ""
                continue
            reader = csv.reader(io.StringIO(r["text"], newline=""), delimiter=delims[r["file_id"]])
            n = 0
            for row in reader:
                if not row:
                    continue
                want[(r["file_id"], n)] = row
                n += 1
        assert got.keys() == want.keys()
        bad = [k for k in got if got[k] != want[k]]
        assert not bad, (bad[:3], [got[k] for k in bad[:3]], [want[k] for k in bad[:3]])
        texts.unpersist()
