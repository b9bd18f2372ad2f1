"""Web archives written with an index, and read back by coalesced byte ranges.

Every task writes one archive of gzip members, one for each record, and returns an index row with
offset, length, URL and payload digest. Readers sort the index rows that they were given and fetch
neighbouring records in one read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.session import cut_lineage, num_partitions, ship_package

GAP = 1 << 16  # unread bytes that one read may span between two records
READ = 1 << 23  # bytes after which a read ends
SPREAD = 1 << 22  # bytes of an archive that go to one reading task

INDEX = "archive string, offset long, length long, url string, digest string, page_id long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC 1.1 record; a revisit holds the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",  # the pages carry no time
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of one uncompressed record; raises ValueError if its payload fails its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and payload_digest(payload) != digest:
        raise ValueError(f"damaged record of page {page('WARC-Record-ID')}")
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_bytes": int(http.rpartition(b": ")[2]), "payload_digest": digest,
            "payload": payload if fields["WARC-Type"] == "response" else None}


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   min_revisit_bytes: int = 0) -> DataFrame:
    """Write every page to archives in ``folder`` and return their index (see ``INDEX``).

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes the one with the largest
    id is stored, and the others as revisits of it; repeated rows of that page are stored again.
    A null html is an empty payload. Pages whose ids are all null are all stored. ``folder`` must
    be one that all executors reach by ``pyarrow.fs``. The archive of a task that failed stays
    behind without index rows.
    """
    spark = pages.sparkSession
    ship_package(spark)
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                         F.coalesce(F.col(html_col), F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    stored = pages.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha1").agg(F.max("page_id").alias("stored"))
    pages = pages.join(stored, "sha1", "left").select("page_id", "url", "html", "stored")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at, out, offset = None, f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for page_id, url, html, best in zip(*batch.columns):
                page_id, url, payload, best = page_id.as_py(), url.as_py(), html.as_py().encode(), best.as_py()
                digest = payload_digest(payload)
                data = gzip.compress(_record(page_id, url, payload, digest, best, best not in (None, page_id)), 6, mtime=0)
                if out is None:
                    store, path = fs.FileSystem.from_uri(at)
                    store.create_dir(path.rpartition("/")[0])
                    out = store.open_output_stream(path, compression=None)
                out.write(data)
                rows.append((at, offset, len(data), url, digest, page_id))
                offset += len(data)
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), _INDEX_TYPES)], _INDEX_NAMES)
        if out is not None:
            out.close()

    return cut_lineage(pages.mapInArrow(write, INDEX))


_INDEX_NAMES = ["archive", "offset", "length", "url", "digest", "page_id"]
_INDEX_TYPES = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]


def coalesced(ranges: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Sorted (offset, length) ranges joined into reads: (start, end, ranges in it)."""
    start = end = 0
    held: list[tuple[int, int]] = []
    for offset, length in ranges:
        if held and (offset > end + GAP or offset + length - start > READ):
            yield start, end, held
            held = []
        if not held:
            start = end = offset
        held.append((offset, length))
        end = max(end, offset + length)
    if held:
        yield start, end, held


def read_records(index: DataFrame) -> DataFrame:
    """The records (see ``RECORD``) of the given index rows, each checked against its digest.

    A revisit has no payload of its own but tells the size and digest of the full one.
    """
    ship_package(index.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            while rows:
                own = [r[1:] for r in rows if r[0] == rows[0][0]]
                if name != rows[0][0]:
                    name = rows[0][0]
                    store, path = fs.FileSystem.from_uri(name)
                    source = store.open_input_file(path)
                rows = rows[len(own) :]
                for start, end, ranges in coalesced(own):
                    data = source.read_at(end - start, start)
                    found = [parse_record(gzip.decompress(data[o - start : o - start + n])) for o, n in ranges]
                    yield pa.RecordBatch.from_pylist(found, schema)

    dealt = (index.select("archive", "offset", "length")
             .repartition(num_partitions(index.sparkSession), "archive", F.floor(F.col("offset") / SPREAD))
             .sortWithinPartitions("archive", "offset"))
    return dealt.mapInArrow(read, RECORD)
