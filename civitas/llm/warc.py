"""Metadata and plain-text records derived from archived web responses.

Each ``response`` record of a WARC archive yields two records that refer to it by its id: a
``metadata`` record with the response's own headers, and a ``conversion`` record with the
page as plain text. Record ids derive from the response's id, so a repeated run gives the
same records. Digests are labelled SHA-1 in base 32, as archives use them.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from civitas.llm.text import TAG_REST

# The head itself isn't cut out: its end tag may be missing, and only these elements of it hold text.
UNSEEN = re.compile(r"<!--.*?(?:-->|$)|<(title|script|style|template|noscript)(?=[\s/>]).*?(?:</\1\s*>|$)", re.S | re.I)
BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|tr|ul)\b" + TAG_REST, re.I)
TAG = re.compile(r"</?[a-z!?]" + TAG_REST, re.I)
RECORD = "record_id string, record_type string, refers_to string, headers map<string,string>, block string"


def plain_text(page: str) -> str:
    """The page's visible text, a line for each block, with single spaces."""
    text = html.unescape(TAG.sub("", BREAK.sub("\n", UNSEEN.sub("", page))).replace("\x00", ""))
    return "\n".join(line for line in (" ".join(raw.split()) for raw in text.split("\n")) if line)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _record(kind: str, response: dict, content_type: str, block: str) -> dict:
    source = response["record_id"] or ""
    body = block.encode("utf-8", "replace")
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>",
        "WARC-Refers-To": source,
        "WARC-Target-URI": response["target_uri"],
        "WARC-Date": response["date"],
        "WARC-Block-Digest": digest(body),
        "Content-Type": content_type,
        "Content-Length": str(len(body)),
    }
    headers = {name: value for name, value in headers.items() if value is not None}
    return {"record_id": headers["WARC-Record-ID"], "record_type": kind, "refers_to": source, "headers": headers, "block": block}


def derive(response: dict) -> list[dict]:
    """The metadata and the conversion record of one response."""
    payload = response["payload"] or ""
    fields = {"payload-digest": digest(payload.encode("utf-8", "replace")), "http-status": response["status"]}
    fields |= {f"http-{name.lower()}": value for name, value in sorted((response["http_headers"] or {}).items())}
    lines = "".join(f"{name}: {' '.join(str(value).split())}\r\n" for name, value in fields.items() if value is not None)
    return [_record("metadata", response, "application/warc-fields", lines), _record("conversion", response, "text/plain; charset=utf-8", plain_text(payload))]


def derivatives(responses: DataFrame) -> DataFrame:
    """Two records for each response.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` (ISO text), ``status``,
    ``http_headers`` (map) and ``payload`` (text). Returns ``record_id``, ``record_type``,
    ``refers_to``, ``headers`` and ``block``. Null payloads are empty; null fields leave
    their header out. Repeated responses yield repeated records.
    """
    names = ["record_id", "target_uri", "date", "status", "http_headers", "payload"]

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = (dict(zip(names, row)) for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False))
            yield pd.DataFrame([record for row in rows for record in derive(row)], columns=["record_id", "record_type", "refers_to", "headers", "block"])

    fields = responses.select("record_id", "target_uri", "date", responses["status"].cast("string").alias("status"), "http_headers", "payload")
    return fields.mapInPandas(convert, RECORD)
