"""Tests for lossless WARC round trips and the references and digests of derived records. All records are synthetic."""

import base64
import gzip
import hashlib
import json

import pytest

from spokewise.llm.derivatives import derive_records, build_record_index
from spokewise.llm.warc import RECORD_SCHEMA, read_warc, write_warc
from tests.llm.samples import get_physical_plan, with_extra_columns
from tests.support import rows, table

HTML = '<title>Caf&eacute;</title><script>x()</script><p>Déjà <a href="/a?b&amp;c">vu</a><p>two'


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(name, payload, *http_headers, **warc_headers):
    headers = [("WARC-Type", "response"), ("WARC-Record-ID", f"<urn:test:{name}>")]
    headers += [
        ("WARC-Date", "2024-05-06T07:08:09Z"),
        ("WARC-Target-URI", f"http://{name}.test/"),
        *warc_headers.items(),
    ]
    return (
        headers,
        "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + payload,
    )


def derived(spark, records):
    """Return the derived records keyed by (source record id, WARC type)."""
    index_rows = build_record_index(
        derive_records(table(spark, records, RECORD_SCHEMA))
    ).collect()
    return {
        (row.refers_to.removeprefix("<urn:test:")[:-1], row.warc_type): row
        for row in index_rows
    }


@pytest.mark.parametrize("compress", [False, True])
def test_records_round_trip_byte_for_byte(spark, tmp_path, compress):
    blocks = [
        b"",
        bytes(range(256)) * 9000,
        b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        b"\r\n\r",
        b"x",
        b"x",
    ]
    records = [
        (
            [
                ("WARC-Type", "resource"),
                ("Note", "é: 1"),
                ("Content-Length", str(len(b))),
            ],
            b,
        )
        for b in blocks
    ]
    input_df = table(spark, records, RECORD_SCHEMA)
    path = str(tmp_path / "archive")
    write_warc(input_df.coalesce(1), path, compress=compress, records_per_file=4)
    loaded_df = read_warc(spark, path)
    assert sorted(loaded_df.select("headers", "block").collect()) == sorted(
        input_df.collect()
    )
    assert rows(loaded_df.select("number", "error")) == [
        (number, None) for number in (0, 0, 1, 1, 2, 3)
    ]


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    valid_record = b"WARC/1.0\r\nwarc-type: resource\r\nNote: a\r\n b\r\ncontent-length: 2\r\n\r\nok\r\n\r\n"
    # Deliberately corrupted: stray bytes, a record with an invalid Content-Length, and a truncated record.
    parts = [
        valid_record,
        b"stray\n",
        valid_record,
        b"WARC/1.0\r\nContent-Length: x\r\n\r\n",
    ]
    parts += [b"WARC/1.0\r\nContent-Length: 99\r\n\r\nab"]
    (tmp_path / "a.warc").write_bytes(b"".join(parts))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    records = read_warc(spark, str(tmp_path)).orderBy("file", "number").collect()
    assert [row.error for row in records] == [
        None,
        "not a record",
        None,
        "no length",
        "cut short",
    ] * 2
    assert all(
        row.block == b"ok" and row.headers[1].value == "a b"
        for row in records
        if not row.error
    )


def test_derived_records_are_linked_and_preserve_headers_and_digests(spark):
    payload = HTML.encode()
    digest_header = {"WARC-Payload-Digest": sha1(payload)}
    source = response(
        "page", payload, "Content-Type: text/html", "A: 1", "A: 2", **digest_header
    )
    records = derived(spark, [source, ([("WARC-Type", "request")], b"GET /")])
    metadata = records.pop(("page", "metadata"))
    conversion = records.pop(("page", "conversion"))
    assert not records and conversion.block.decode() == "Déjà vu\ntwo"
    assert (metadata.concurrent_to, conversion.concurrent_to) == (
        conversion.record_id,
        metadata.record_id,
    )
    for record in (metadata, conversion):
        assert (record.target_uri, record.date) == (
            "http://page.test/",
            "2024-05-06T07:08:09Z",
        )
        assert (record.block_digest, record.source_payload_digest) == (
            sha1(record.block),
            sha1(payload),
        )
    assert json.loads(metadata.block) == {
        "record_id": "<urn:test:page>",
        "warc_headers": list(map(list, source[0])),
        "http_status": "HTTP/1.1 200 OK",
        "http_headers": [["Content-Type", "text/html"], ["A", "1"], ["A", "2"]],
        "digests": {
            "block": {"value": sha1(source[1]), "verified": None},
            "payload": {"value": sha1(payload), "verified": True},
        },
        "payload_bytes": len(payload),
        "title": "Café",
        "links": ["/a?b&c"],
    }


def test_http_bodies_are_dechunked_decompressed_and_decoded(spark):
    compressed = gzip.compress(HTML.encode("latin-1"))
    plain_text_header = "Content-Type: text/plain"
    chunked = b"5\r\n%b\r\n%x;a=b\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    encoding_headers = (
        "Content-Type: text/html; charset=ISO-8859-1",
        "Content-Encoding: gzip",
        "Transfer-Encoding: chunked",
    )
    records = derived(
        spark,
        [
            response("packed", chunked, *encoding_headers),
            response(
                "long", b"<word> " * 500_000, plain_text_header + "; charset=none"
            ),
            response(
                "image",
                b"\x89PNG",
                "Content-Type: image/png",
                **{"WARC-Block-Digest": sha1(b"other")},
            ),
            response(
                "broken", b"not gzip", plain_text_header, "Content-Encoding: gzip"
            ),
        ],
    )
    texts = {
        name: row.block.decode()
        for (name, warc_type), row in records.items()
        if warc_type == "conversion"
    }
    assert texts == {"packed": "Déjà vu\ntwo", "long": "<word> " * 500_000}
    assert "error" in json.loads(records["broken", "metadata"].block)
    assert (
        json.loads(records["image", "metadata"].block)["digests"]["block"]["verified"]
        is False
    )


def test_derivation_is_deterministic_for_edge_case_records(spark, tmp_path):
    empty = response("empty", b"", "Content-Type: text/html")
    records = [
        empty,
        empty,
        ([("warc-type", "Response"), (None, "x"), ("WARC-Date", None), None], None),
        (None, b"x"),
    ]
    derived_df = derive_records(
        with_extra_columns(table(spark, records, RECORD_SCHEMA), "name", "value")
    )
    assert "Exchange" not in get_physical_plan(derived_df)
    record_counts = rows(
        build_record_index(derived_df)
        .groupBy("warc_type", "record_id")
        .count()
        .drop("record_id")
    )
    assert record_counts == [("conversion", 2), ("metadata", 1), ("metadata", 2)]
    write_warc(derived_df, str(tmp_path / "derived"))
    loaded_df = read_warc(spark, str(tmp_path / "derived")).select("headers", "block")
    assert sorted(loaded_df.collect()) == sorted(derived_df.collect())


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(derive_records(table(spark, [], RECORD_SCHEMA)), str(tmp_path / "empty"))
    assert rows(read_warc(spark, str(tmp_path / "empty"))) == []
