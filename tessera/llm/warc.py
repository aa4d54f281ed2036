"""Write and read WARC archives whose records may be split into segments.

Spark's text writer and reader move the archives, so they can lie in any storage
that Spark reaches: a record is one row, and the blank lines that end it are the line
separator. Long records are written as a first segment and continuation records.
The reader groups those by the record they continue, orders them by segment number,
checks the total length and removes the chunked framing of the HTTP body.
"""

from __future__ import annotations

import base64
import hashlib
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ship_package

#: Longest block of a record that is not split, and longest chunk of an HTTP body.
SEGMENT_BYTES = 65_536
CHUNK_BYTES = 16_384
#: Shorter payloads are stored again rather than referred to.
LEAST_SHARED = 100

#: Says that a revisit's payload has the digest of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BREAK = b"\r\n\r\n"
_NEXT = _BREAK + b"WARC/1."
_RECORD = "record_id string, type string, refers_to string, digest string, origin string, number int, total bigint, block binary"


def _header(**fields: object) -> bytes:
    named = (("WARC-" if k[0] != "_" else "") + k.strip("_").replace("_", "-") + f": {v}" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + "\r\n".join(named).encode() + _BREAK


def chunked(body: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Frame an HTTP body for chunked transfer."""
    parts = [body[a : a + size] for a in range(0, len(body), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def unchunked(framed: bytes) -> bytes:
    """The body behind chunked transfer framing; ValueError if the framing is broken."""
    parts, at = [], 0
    while True:
        line = framed.index(b"\r\n", at)
        size = int(framed[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size
        if framed[at : at + 2] != b"\r\n":
            raise ValueError("a chunk is shorter or longer than it says")
        parts.append(framed[line + 2 : at])
        at += 2


def _records(name: str, url: str, date: str, body: bytes, first: str | None, segment: int) -> list[bytes]:
    digest = f"sha256:{hashlib.sha256(body).hexdigest()}"
    about = {"Record_ID": name, "Date": date, "Target_URI": " ".join(url.split()) or None, "Payload_Digest": digest, "_Content_Type": "application/http; msgtype=response"}
    if first is not None:
        block = f"HTTP/1.1 200 OK\r\nContent-Length: {len(body)}\r\n\r\n".encode()
        return [_header(Type="revisit", Refers_To=first, Profile=SAME_PAYLOAD, **about, _Content_Length=len(block)) + block]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(body)
    parts = [block[a : a + segment] for a in range(0, len(block), segment)]
    out = [_header(Type="response", **about, Segment_Number=1 if len(parts) > 1 else None, _Content_Length=len(parts[0])) + parts[0]]
    for k, part in enumerate(parts[1:], 2):
        place = {"Segment_Origin_ID": name, "Segment_Number": k, "Segment_Total_Length": len(block) if k == len(parts) else None}
        out.append(_header(Type="continuation", Record_ID=f"{name[:-1]}:{k}>", Date=date, **place, _Content_Length=len(part)) + part)
    return out


def write_archive(spark: SparkSession, pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files to the new folder ``path``.

    The payload is the html in UTF-8, empty for null. Of pages with equal payloads of
    LEAST_SHARED bytes or more, the one with the smallest page_id is a response and the
    others are revisits that refer to it. Repeated page_ids each get a record.
    ``pages`` is read twice and must have its rows in the same places both times, as a
    stored table has. All records bear the time of the call.
    """
    ship_package(spark)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("body"), F.monotonically_increasing_id().alias("copy"))
    digest = F.sha2("body", 256)
    # Only payloads that come up again matter, so this table stays small beside the pages.
    shared = pages.filter(F.octet_length("body") >= LEAST_SHARED).groupBy(digest.alias("digest")).agg(F.min(F.struct("page_id", "copy")).alias("first"), F.count("*").alias("copies"))
    pages = pages.join(shared.filter("copies > 1"), digest == F.col("digest"), "left")

    def name(page: str, copy: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("none")), F.lit(":"), copy, F.lit(">"))

    repeats = F.col("copies").isNotNull() & ~F.col("first.page_id").eqNullSafe(F.col("page_id"))
    rows = pages.select(name("page_id", "copy").alias("name"), "url", "body", F.when(repeats, name("first.page_id", "first.copy")).alias("first"))

    def run(batches):
        for batch in batches:
            for a in range(0, len(batch), 500):
                made = []
                for record, url, body, first in zip(*(c.to_pylist() for c in batch.slice(a, 500).columns), strict=True):
                    made += _records(record, url, date, body, first, segment_bytes)
                yield pa.RecordBatch.from_pydict({"value": pa.array(made, pa.binary())})

    lines = rows.mapInArrow(run, "value binary").select(F.col("value").cast("string").alias("value"))
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _parsed(piece: bytes) -> tuple[tuple | None, bytes]:
    """The fields of _RECORD, or None if the block is not complete yet, and what follows the block."""
    head, _, block = piece.partition(_BREAK)
    fields = {k.strip().lower(): v.strip() for k, v in (line.split(":", 1) for line in head.decode(errors="replace").split("\r\n") if ":" in line)}
    length = int(fields.get("content-length", 0))
    if len(block) < length:
        return None, b""
    number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
    origin = fields.get("warc-segment-origin-id") or (fields.get("warc-record-id") if number else None)
    digest = fields.get("warc-payload-digest")
    record = (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-refers-to"), digest, origin, number and int(number), total and int(total), block[:length])
    return record, block[length:]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The single records of gzipped WARC files, continuation records included.

    Lines are cut where a record's end meets the next one's version line. A payload
    may hold the same bytes; such a record comes in several pieces, which are joined
    until the block has its declared length. The line reader may also miss a cut that
    runs across its buffer; then a piece holds several records. Gzipped files are read whole and in order.
    """
    ship_package(spark)

    def run(batches):
        held, last = None, None
        for batch in batches:
            found = []
            for piece, file in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file != last:
                    held, last = None, file
                piece = piece if held is None else held + _NEXT + piece
                while True:
                    record, rest = _parsed(piece)
                    held = piece if record is None else None
                    if record is not None:
                        found.append(record)
                    if not rest.startswith(_NEXT):
                        break
                    piece = rest[len(_NEXT) :]
            columns = list(zip(*found, strict=True)) if found else [[]] * 8
            kinds = [pa.string()] * 5 + [pa.int32(), pa.int64(), pa.binary()]
            names = [part.split()[0] for part in _RECORD.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    lines = spark.read.option("lineSep", "\r\n\r\nWARC/1.").text(path)
    return lines.select(F.col("value").cast("binary"), "_metadata.file_path").mapInArrow(run, _RECORD)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per response and revisit of the archive, segments joined.

    Returns record_id, type, refers_to, declared_digest, payload_bytes (of a revisit:
    of the payload it stands for), payload (null for a revisit) and ``complete``: the
    segments are all there, their total length and the framing are right, and the
    payload has its declared digest, unless that is of an unknown kind. An incomplete
    record keeps its row, with a null payload.
    """
    records = read_records(spark, path).filter("type in ('response', 'revisit', 'continuation')")
    whole = records.filter("number is null").select("record_id", "type", "refers_to", "digest", F.lit(True).alias("joined"), "block")
    parts = records.filter("number is not null").groupBy("origin").agg(
        F.max(F.when(F.col("number") == 1, F.struct("type", "refers_to", "digest"))).alias("head"),
        F.max("total").alias("total"),
        F.max("number").alias("last"),
        F.sort_array(F.collect_list(F.struct("number", "block"))).alias("parts"),
    )
    joined = parts.select(F.col("origin").alias("record_id"), "head.*", (F.size("parts") == F.col("last")).alias("joined"), "total", F.col("parts.block").alias("blocks"))
    whole = whole.select("record_id", "type", "refers_to", "digest", "joined", F.lit(None).cast("bigint").alias("total"), F.array("block").alias("blocks"))

    def run(batches):
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                rows = [_payload(*row) for row in zip(*(part.column(k).to_pylist() for k in (1, 3, 4, 5, 6)), strict=True)]
                sizes, payloads, complete = zip(*rows, strict=True)
                made = [pa.array(sizes, pa.int64()), pa.array(payloads, pa.binary()), pa.array(complete, pa.bool_())]
                yield pa.RecordBatch.from_arrays([*part.columns[:4], *made], names=["record_id", "type", "refers_to", "declared_digest", "payload_bytes", "payload", "complete"])

    schema = "record_id string, type string, refers_to string, declared_digest string, payload_bytes bigint, payload binary, complete boolean"
    return whole.union(joined).mapInArrow(run, schema)


def _payload(kind: str | None, digest: str | None, joined: bool, total: int | None, blocks: list[bytes]) -> tuple[int | None, bytes | None, bool]:
    block = b"".join(blocks)
    head, _, body = block.partition(_BREAK)
    fields = dict(line.lower().split(b":", 1) for line in head.split(b"\r\n") if b":" in line)
    if kind == "revisit":
        size = fields.get(b"content-length")
        return size and int(size), None, joined
    if not joined or kind is None or total not in (None, len(block)):
        return None, None, False
    try:
        body = unchunked(body) if fields.get(b"transfer-encoding", b"").strip() == b"chunked" else body
    except ValueError:
        return None, None, False
    return (len(body), body, True) if digest is None or _agrees(digest, body) else (None, None, False)


def _agrees(digest: str, body: bytes) -> bool:
    """False if ``digest`` (an algorithm, a colon and the value in hex or base 32) is known to be another body's."""
    algorithm, _, value = digest.partition(":")
    if algorithm.lower() not in ("md5", "sha1", "sha256", "sha512"):
        return True
    made = hashlib.new(algorithm.lower(), body).digest()
    return value.lower() == made.hex() or value.upper().rstrip("=") == base64.b32encode(made).decode().rstrip("=")


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """What an archive made by ``write_archive`` says of each page.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to. The
    digest of a response is that of the payload as read.
    """
    rows = read_archive(spark, path)
    digest = F.when(F.col("type") == "revisit", F.col("declared_digest")).otherwise(F.sha2("payload", 256))
    digest = F.regexp_replace(digest, "^sha256:", "")
    page = r"^<urn:page:(-?\d+)"
    return rows.select(
        F.expr(rf"try_cast(regexp_extract(record_id, r'{page}', 1) as bigint)").alias("page_id"),
        "payload_bytes",
        digest.alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.expr(rf"try_cast(regexp_extract(refers_to, r'{page}', 1) as bigint)").alias("refers_to"),
    )
