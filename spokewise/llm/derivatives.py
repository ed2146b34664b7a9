"""Derive metadata and plain-text records from WARC response records.

Every response produces a ``metadata`` record: a JSON envelope with its WARC and HTTP headers, digests, title
and links. A text response also produces a ``conversion`` record with its text in UTF-8. Both reference the
response in ``WARC-Refers-To`` and each other in ``WARC-Concurrent-To``. Their ids are derived
deterministically from the response, so reruns and task retries produce identical records.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower

from spokewise.llm.dom import parse, parse_attributes
from spokewise.llm.tasks import map_partitions
from spokewise.llm.warc import (
    RECORD_SCHEMA,
    Headers,
    headers_to_dict,
    digest,
    digest_matches,
    header,
    parse_headers,
)

# A body whose decompressed size exceeds this limit is reported as unreadable.
MAX_BODY_BYTES = 2**28

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)


def _split_response(block: bytes) -> tuple[str | None, Headers, bytes]:
    """Split an HTTP response into status line, headers and payload. A non-HTTP block is treated as all payload."""
    if not block.startswith(b"HTTP/"):
        return None, [], block
    head, *payload = _END_OF_HEADERS.split(block, maxsplit=1)
    status, *lines = head.splitlines()
    return status.decode(errors="replace"), parse_headers(lines), b"".join(payload)


def _extract_body(payload: bytes, http_headers: dict[str, str]) -> bytes:
    """Decode chunked transfer encoding and decompress the payload."""
    if "chunked" in http_headers.get(
        "transfer-encoding", ""
    ).lower() and _CHUNK_SIZE.match(payload):
        chunks, offset = [], 0
        while (size_match := _CHUNK_SIZE.match(payload, offset)) and (
            size := int(size_match[1], 16)
        ):
            chunks.append(
                payload[size_match.end() : (offset := size_match.end() + size)]
            )
        payload = b"".join(chunks)
    encoding = http_headers.get("content-encoding", "").lower()
    if encoding in ("", "identity"):
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding {encoding}")
    # This wbits value auto-detects gzip and zlib headers.
    body = zlib.decompressobj(32 + zlib.MAX_WBITS).decompress(
        payload, MAX_BODY_BYTES + 1
    )
    if len(body) > MAX_BODY_BYTES:
        raise ValueError("the body is too large to unpack")
    return body


def _decode(body: bytes, content_type: str) -> str:
    """Decode the body with the charset declared in the headers or the page, falling back to UTF-8."""
    if charset_match := _CHARSET.search(content_type.encode() + b" " + body[:1024]):
        with suppress(LookupError, UnicodeError):
            return body.decode(charset_match[1].decode(), errors="replace")
    return body.decode(errors="replace")


def _read_payload(
    payload: bytes, http_headers: dict[str, str]
) -> tuple[str | None, dict]:
    """Return the payload's plain text, if any, and its metadata (title and links, or an error)."""
    content_type = http_headers.get("content-type", "").lower()
    is_html = content_type.startswith(_HTML_TYPES) or (
        not content_type and payload.lstrip().startswith(b"<")
    )
    if not is_html and not content_type.startswith("text/plain"):
        return None, {}
    try:
        text = _decode(_extract_body(payload, http_headers), content_type)
    except (ValueError, zlib.error) as error:
        return None, {"error": str(error)}
    if not is_html:
        return text, {}
    page = parse(text)
    hrefs = (parse_attributes(link).get("href") for link in page.links)
    return "\n".join(page.blocks), {
        "title": page.title,
        "links": list(filter(None, hrefs)),
    }


def _make_record_id(*parts: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts))}>"


def _derive_from_response(
    headers: Headers, block: bytes
) -> Iterator[tuple[Headers, bytes]]:
    warc_headers = headers_to_dict(headers)
    status, http_headers, payload = _split_response(block)
    text, payload_metadata = _read_payload(payload, headers_to_dict(http_headers))

    digests = {}
    for part, data in (("block", block), ("payload", payload)):
        stored = warc_headers.get(f"warc-{part}-digest")
        digests[part] = {
            "value": stored or digest(data),
            "verified": digest_matches(stored, data) if stored else None,
        }
    uri = warc_headers.get("warc-target-uri")
    date = warc_headers.get("warc-date")
    source_id = warc_headers.get("warc-record-id") or _make_record_id(
        uri or "", date or "", digests["block"]["value"]
    )
    envelope = {
        "record_id": source_id,
        "warc_headers": headers,
        "http_status": status,
        "http_headers": http_headers,
        "digests": digests,
        "payload_bytes": len(payload),
        **payload_metadata,
    }
    contents = {
        "metadata": ("application/json", json.dumps(envelope, ensure_ascii=False))
    }
    if text is not None:
        contents["conversion"] = ("text/plain; charset=utf-8", text)

    ids = {warc_type: _make_record_id(source_id, warc_type) for warc_type in contents}
    for warc_type, (content_type, content) in contents.items():
        derived_block = content.encode(errors="replace")
        fields = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", ids[warc_type]),
            ("WARC-Date", date),
            ("WARC-Target-URI", uri),
            ("WARC-Refers-To", source_id),
            *(
                ("WARC-Concurrent-To", other_id)
                for other_id in ids.values()
                if other_id != ids[warc_type]
            ),
            ("WARC-Source-Payload-Digest", digests["payload"]["value"]),
            ("WARC-Block-Digest", digest(derived_block)),
            ("Content-Type", content_type),
            ("Content-Length", str(len(derived_block))),
        ]
        yield [
            (name, value) for name, value in fields if value is not None
        ], derived_block


def derive_records(records: DataFrame) -> DataFrame:
    """Return the ``metadata`` and ``conversion`` records of every response, ready for ``write_warc``.

    Existing digests are preserved and verified; missing ones are computed. A missing response id is generated
    from the URI, date and block. A null block is treated as empty, and headers with a null name or value are
    skipped. A body that is not text, or cannot be decompressed, produces only metadata, with an ``error`` in the
    latter case. Bodies are not truncated. Duplicate responses produce duplicate records, and other record types
    and columns are ignored. No shuffle is required.
    """

    def derive_partition(
        responses: Iterator[tuple[list, list, bytes | None]],
    ) -> Iterator[tuple[Headers, bytes]]:
        for names, values, block in responses:
            yield from _derive_from_response(
                [field for field in zip(names, values) if None not in field],
                block or b"",
            )

    responses = records.where(lower(header("WARC-Type")) == "response")
    return map_partitions(
        responses.select("headers.name", "headers.value", "block"),
        derive_partition,
        RECORD_SCHEMA,
    )


def build_record_index(records: DataFrame) -> DataFrame:
    """Return the records with their main WARC headers extracted into columns."""
    columns = {
        "record_id": "WARC-Record-ID",
        "warc_type": "WARC-Type",
        "refers_to": "WARC-Refers-To",
        "concurrent_to": "WARC-Concurrent-To",
        "target_uri": "WARC-Target-URI",
        "date": "WARC-Date",
        "source_payload_digest": "WARC-Source-Payload-Digest",
        "block_digest": "WARC-Block-Digest",
    }
    return records.select(
        *(header(name).alias(column) for column, name in columns.items()),
        "headers",
        "block",
    )
