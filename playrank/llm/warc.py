"""WARC archives with an index of byte ranges, written and read in parallel.

Each task appends its records to one archive file, every record a gzip member of its own,
and returns an index row per record: archive, offset, length, URL and digest. The index is
stored as a table. To read records back, their index rows are sorted and neighbouring ranges
merged, so that a task makes few sequential reads however many records are selected.

Archives live under a folder that driver and executors share (``file://``, ``hdfs://``,
``s3://`` or ``gs://``).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.llm.text import slices

#: Stretch of an archive whose selected records one task reads together.
STRETCH_BYTES = 32 << 20
#: Bytes between two selected records that are read over rather than skipped with a new read.
GAP_BYTES = 64 << 10
DATE = "1970-01-01T00:00:00Z"
ID_PREFIX = "urn:page:"

INDEX_SCHEMA = ("page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
                "archive string, `offset` bigint, length bigint")
RECORD_SCHEMA = ("page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
                 "payload_bytes bigint, payload binary")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _uri(page_id: int | None) -> str:
    return f"<{ID_PREFIX}{'' if page_id is None else page_id}>"


def _page(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(ID_PREFIX)
    return int(number) if number else None


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One gzip member: a response with its payload, or a revisit with the HTTP header alone."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _uri(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else " ".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Refers-To": _uri(refers_to) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 1, mtime=0)


def parse_record(member: bytes) -> dict:
    """Fields of a record made by :func:`make_record`; raises if a payload doesn't match its digest."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.decode().rpartition("Content-Length: ")[2])
    found = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or digest(payload) != found):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": _page(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": _page(fields.get("WARC-Refers-To")),
        "payload_digest": found,
        "payload_bytes": size,
        "payload": None if revisit else payload,
    }


def find_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id`` and ``refers_to`` of pages whose payload a page with a larger id has too."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    known = (pages.where("page_id is not null").where(F.octet_length(payload) >= least_bytes)
             .select("page_id", F.unhex(F.sha1(payload)).alias("digest")))
    last = known.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("_least"))
    return (known.join(last.where("_least < refers_to").drop("_least"), "digest")
            .where("page_id < refers_to").groupBy("page_id").agg(F.max("refers_to").alias("refers_to")))


def write_archives(pages: DataFrame, root: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) under ``root``; return the stored index.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest id becomes
    a response and the others revisit it. A null html is an empty payload; a null id is always a
    response; repeated rows get a record each. An archive whose task failed is left without index
    rows, so nothing reads it.
    """
    joined = pages.select("page_id", "url", "html").join(find_revisits(pages, least_bytes), "page_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(root)
        name = f"{uuid.uuid4().hex}.warc.gz"
        out, offset = None, 0
        for part in slices(batches, "html"):
            if out is None:
                store.create_dir(f"{folder}/archives", recursive=True)
                out = store.open_output_stream(f"{folder}/archives/{name}", compression=None)
            rows = []
            for row in part.to_pylist():
                payload = (row["html"] or "").encode()
                record = make_record(row["page_id"], row["url"], payload, row["refers_to"])
                out.write(record)
                rows.append((row["page_id"], row["url"], "response" if row["refers_to"] is None else "revisit",
                             row["refers_to"], digest(payload), name, offset, len(record)))
                offset += len(record)
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "archive", "offset", "length"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
        if out is not None:
            out.close()

    joined.mapInArrow(run, INDEX_SCHEMA).write.parquet(f"{root}/index")
    return read_index(pages.sparkSession, root)


def read_index(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{root}/index")


def merge_ranges(ranges: list[tuple[int, int]], gap: int = GAP_BYTES) -> list[tuple[int, int, list[tuple[int, int]]]]:
    """Join (offset, length) ranges less than ``gap`` bytes apart: start, end and the ranges within."""
    out: list[tuple[int, int, list]] = []
    for offset, length in sorted(ranges):
        if out and offset - out[-1][1] <= gap:
            start, end, within = out[-1]
            within.append((offset, length))
            out[-1] = (start, max(end, offset + length), within)
        else:
            out.append((offset, offset + length, [(offset, length)]))
    return out


def read_records(index: DataFrame, root: str) -> DataFrame:
    """Records that rows of the index name, with payload (null for revisits), size and digest."""
    stretches = (
        index.groupBy("archive", F.floor(F.col("offset") / STRETCH_BYTES).alias("stretch"))
        .agg(F.collect_list(F.struct("offset", "length")).alias("ranges"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(root)
        for row in (r for batch in batches for r in batch.to_pylist()):
            with store.open_input_file(f"{folder}/archives/{row['archive']}") as file:
                for start, end, within in merge_ranges([(r["offset"], r["length"]) for r in row["ranges"]]):
                    data = file.read_at(end - start, start)
                    for at in range(0, len(within), 200):
                        yield pa.RecordBatch.from_pylist(
                            [parse_record(data[o - start : o - start + n]) for o, n in within[at : at + 200]],
                            schema=_RECORD)

    return stretches.mapInArrow(run, RECORD_SCHEMA)


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                     ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload", pa.binary())])
