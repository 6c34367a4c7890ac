"""Writing pages to WARC archives and reading archives back.

Archives are written and read with Spark's text source, so they can lie in any
store that Spark reaches. Each task writes one gzip archive. Long records are
split into segments, and payloads are framed in chunks as a server sends them.

When archives are read, a record may span several segments, which needn't lie in
the same archive. Continuations are brought together by the id of the record
that they continue and put in order of their segment numbers; then the total
length is verified and the chunked framing is decoded. Only segmented records
carry their blocks through that shuffle.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.scratch import shared_path, stored

SEGMENT_BYTES = 65_536
CHUNK_BYTES = 8_192
#: Payloads of at least this many bytes are stored once; equal ones revisit them.
REVISIT_FROM_BYTES = 0

_VERSION = b"WARC/1.1\r\n"
#: What records of all 1.x versions start with.
_MAGIC = b"WARC/1."
_END = "\r\n\r\n"
_NEXT = _END.encode() + _MAGIC
# Ids are text here: pandas would turn a column of numbers and nulls into inexact ones.
_RECORD = ("page_id string, record_type string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary, problem string")
_PARSED = _RECORD + ", origin string, segment int, total long, block binary"
_NAMES = [part.split()[0] for part in _PARSED.split(", ")]


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """HTTP/1.1 chunked framing of ``payload``."""
    parts = [payload[at:at + size] for at in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def unchunked(body: bytes) -> tuple[bytes, str | None]:
    """Payload of a chunked body, and what is wrong with the framing, if anything."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            size = -1
        if size < 0 or end + 2 + size > len(body):
            return b"".join(parts), "broken chunk"
        if size == 0:
            return b"".join(parts), None
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def _header(fields: dict[str, object]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode()


def _records(page_id, url, payload: bytes, digest: str, refers_to, revisit: bool,
             segment_bytes: int, date: str) -> Iterator[bytes]:
    """The record of a page, or its segments."""
    framed = len(payload) >= CHUNK_BYTES
    http = b"HTTP/1.1 200 OK\r\n" + _header({
        "Content-Type": "text/html; charset=utf-8",
        **({"Transfer-Encoding": "chunked"} if framed else {"Content-Length": len(payload)}),
    }) + b"\r\n"
    block = http if revisit else http + (chunked(payload) if framed else payload)
    parts = [block[at:at + segment_bytes] for at in range(0, len(block), segment_bytes)]
    name = f"<urn:uuid:{uuid.uuid4()}>"
    for number, part in enumerate(parts, 1):
        first, many = number == 1, len(parts) > 1
        yield _VERSION + _header({
            "WARC-Type": "continuation" if not first else "revisit" if revisit else "response",
            "WARC-Record-ID": name if first else f"<urn:uuid:{uuid.uuid4()}>",
            "WARC-Date": date,
            "WARC-Target-URI": "".join(str(url or "about:blank").split()),
            "WARC-Payload-Digest": f"sha1:{digest}" if first else None,
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                            if revisit else None,
            "WARC-Segment-Number": number if many else None,
            "WARC-Segment-Origin-ID": None if first else name,
            "WARC-Segment-Total-Length": len(block) if many and number == len(parts) else None,
            "Page-ID": page_id if first else None,
            "Refers-To-Page-ID": refers_to if revisit else None,
            "Payload-Length": len(payload) if first else None,
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(part),
        }) + b"\r\n" + part


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES,
                   revisit_from: int = REVISIT_FROM_BYTES) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html; null html: empty).

    Of equal payloads from ``revisit_from`` bytes on, the one with the largest
    page_id is stored and the others refer to it. Rows that share this id are each
    stored, as are payloads of which no row has an id.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    repeated = stored(pages.filter(F.length("payload") >= revisit_from).groupBy("sha1")
                      .agg(F.max("page_id").alias("stored_in"), F.count(F.lit(1)).alias("n"))
                      .filter("n > 1").drop("n"), "repeated-payloads")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            records = []
            for page, url, body, sha1, home in frame.itertuples(index=False):
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                records += _records(page, url, bytes(body), digest, home, home is not None,
                                    segment_bytes, date)
            yield pd.DataFrame({"record": records})

    elsewhere = F.when(~F.col("page_id").eqNullSafe(F.col("stored_in")), F.col("stored_in"))
    (pages.join(repeated, "sha1", "left")
     .select(F.col("page_id").cast("string"), "url", "payload", "sha1", elsewhere.cast("string"))
     .mapInPandas(write, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", _END).option("compression", "gzip").text(path))


def _decoded(block: bytes, digest: str | None, keep: bool) -> dict:
    """Digest, length and (if kept) bytes of the payload in an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    problem = None
    if b"transfer-encoding: chunked" in head.lower():
        body, problem = unchunked(body)
    found = base32_sha1(body)
    if problem is None and digest is not None and found != digest:
        problem = "other digest than declared"
    return {"payload_digest": found, "payload_bytes": len(body),
            "payload": body if keep else None, "problem": problem}


def _parse(record: bytes, keep: bool) -> tuple[dict | None, bytes]:
    """A record as a row, and what follows it; no row if its block isn't complete."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if colon:
            fields[name.strip().lower()] = value.strip()
    size = int(fields.get("content-length", 0))
    if len(block) < size:
        return None, record
    block, rest = block[:size], block[size:]
    number = lambda name: int(fields[name]) if name in fields else None
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    row = {"page_id": fields.get("page-id"), "record_type": fields.get("warc-type"),
           "refers_to": fields.get("refers-to-page-id"), "payload_digest": digest,
           "payload_bytes": number("payload-length"),
           "origin": fields.get("warc-segment-origin-id", fields.get("warc-record-id")),
           "segment": number("warc-segment-number"), "total": number("warc-segment-total-length")}
    if row["segment"] is not None:
        row["block"] = block
    elif row["record_type"] == "response":
        row |= _decoded(block, digest, keep)
    if rest.startswith(_NEXT):
        return row, rest.removeprefix(_NEXT)
    if rest.strip():
        row["problem"] = row.get("problem") or "more bytes than declared"
    return row, b""


def _rows(rows: list[dict], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names, dtype=object)
    return frame.where(frame.notna(), None)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row for each record: page_id, record_type, refers_to, payload_digest,
    payload_bytes, payload (null for revisits or without ``payloads``) and problem.

    Damaged records stay, with what is wrong in ``problem`` (else null).
    """

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_record = b""
        for frame in frames:
            rows = []
            for part in frame["value"]:
                part = bytes(part)
                if part.startswith(_MAGIC):  # a new archive
                    if open_record:
                        rows.append({"problem": "cut off", "origin": str(uuid.uuid4())})
                    open_record, part = b"", part[len(_MAGIC):]
                # A payload may itself contain what separates records.
                record = open_record + _NEXT + part if open_record else part
                # Nor does the text source find every separator that lies across its buffers.
                while record:
                    row, record = _parse(record, payloads)
                    if row is None:
                        break
                    if row["record_type"] in ("response", "revisit", "continuation"):
                        rows.append(row)
                open_record = record
            yield _rows(rows, _NAMES)
        if open_record:
            yield _rows([{"problem": "cut off", "origin": str(uuid.uuid4())}], _NAMES)

    def assemble(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[dict] = []

        def joined() -> dict:
            first, block = parts[0], b"".join(bytes(p["block"]) for p in parts)
            whole = [int(p["segment"]) for p in parts] == list(range(1, len(parts) + 1))
            if whole and parts[-1]["total"] == len(block):
                return first | (_decoded(block, first["payload_digest"], payloads)
                                if first["record_type"] == "response" else {})
            return first | {"problem": "missing segments"}

        names = _NAMES[:_NAMES.index("origin")]
        for frame in frames:
            single = frame["segment"].isna()
            rows = []
            for part in frame[~single].to_dict("records"):
                if parts and parts[0]["origin"] != part["origin"]:
                    rows.append(joined())
                    parts.clear()
                parts.append(part)
            yield _rows(frame.loc[single, names].to_dict("records") + [
                {k: r.get(k) for k in names} for r in rows], names)
        if parts:
            yield _rows([{k: v for k, v in joined().items() if k in names}], names)

    text = spark.read.option("lineSep", _NEXT.decode()).text(path)
    return (text.select(F.col("value").cast("binary")).mapInPandas(parse, _PARSED)
            .repartition("origin").sortWithinPartitions("origin", "segment")
            .mapInPandas(assemble, _RECORD)
            .withColumns({c: F.col(c).try_cast("long") for c in ("page_id", "refers_to")}))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, then list the archives' records as read back.

    Returns page_id, payload_bytes, payload_digest (base32 SHA-1), record_type,
    refers_to and problem. Null pages are archived as empty ones; repeated rows
    get a record each.
    """
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    path = shared_path(pages, "archives")
    write_archives(pages, path)
    return read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")
