"""Web archives that are written with an index and read through it.

Each record is a gzip member of its own, so it can be read without the rest of
its file. Writing returns an index with every record's place, length, url and
payload digest. Reading starts from the index: pick its rows by any condition,
and only their bytes are fetched, neighbours in one read.

A payload that occurs on several pages is stored once. The page with the
smallest id holds it as a `response`; the others are `revisit` records that
name that page and carry the payload's digest and length.
"""

from __future__ import annotations

import gzip
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.llm.tables import corpus_table, stored
from sprocket.llm.words import in_slices, text_buffer
from sprocket.sources.publish import fresh_folder

#: A payload shorter than this is always stored again: a revisit record would be no smaller.
LEAST_SHARED_BYTES = 100
FILE_BYTES = 1 << 30
#: Records that lie closer than GAP_BYTES are fetched together, up to READ_BYTES at once.
GAP_BYTES, READ_BYTES = 1 << 16, 1 << 23
#: Records of so many neighbouring bytes are read by one task.
TASK_BYTES = 1 << 26
_SALTS = 32

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "file string, offset long, length long, page_id long, url string, payload_digest string, record_type string"
_RECORD = ("page_id long, url string, record_type string, refers_to long, payload binary, "
           "stated_bytes long, stated_digest string")


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "none").strip("<>").rpartition(":")[2]
    return None if number == "none" else int(number)


def _head(first: str, fields: dict[str, object]) -> bytes:
    return "".join([first, "\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None), "\r\n"]).encode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One archive record as a gzip member; `refers_to` makes it a revisit without the payload."""
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    head = _head("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else _record_id(refers_to),
        "WARC-Profile": None if refers_to is None else _SAME_PAYLOAD,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    })
    return gzip.compress(head + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def parse_record(member: bytes) -> dict[str, object]:
    """The fields of one record; the payload of a revisit is None."""
    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    response = warc["WARC-Type"] == "response"
    return {"page_id": _page_id(warc["WARC-Record-ID"]), "url": warc.get("WARC-Target-URI"), "record_type": warc["WARC-Type"],
            "refers_to": _page_id(warc.get("WARC-Refers-To")), "payload": payload if response else None,
            "stated_bytes": int(fields(http)["Content-Length"]), "stated_digest": warc["WARC-Payload-Digest"].partition(":")[2]}


def _write_rows(folder: str, date: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        out, name, offset = None, "", FILE_BYTES
        for batch in in_slices(batches, "html"):
            if offset >= FILE_BYTES:
                if out:
                    out.close()
                name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                out = store.open_output_stream(f"{path}/{name}", compression=None)
            data, cuts = text_buffer(batch.column("html"))
            rest = batch.drop_columns(["html"]).to_pylist()
            places = []
            for row, a, b in zip(rest, cuts[:-1].tolist(), cuts[1:].tolist()):
                member = record_bytes(row["page_id"], row["url"], data[a:b].tobytes(), row["digest"], row["refers_to"], date)
                out.write(member)
                places.append({"file": f"{folder}/{name}", "offset": offset, "length": len(member), "page_id": row["page_id"],
                               "url": row["url"], "payload_digest": row["digest"],
                               "record_type": "response" if row["refers_to"] is None else "revisit"})
                offset += len(member)
            yield from pa.Table.from_pylist(places, batch_schema).to_batches()
        if out:
            out.close()

    batch_schema = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("page_id", pa.int64()),
                              ("url", pa.string()), ("payload_digest", pa.string()), ("record_type", pa.string())])
    return rows


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write one record per row of `pages` (page_id, url, html) and return the stored index.

    The payload is the html in UTF-8. A null html is an empty payload, and a
    null url is left out of the record. Rows that share the smallest id of
    their payload all keep it; a row without an id keeps its payload unless a
    row with an id has the same. Other columns of `pages` are not used, and an
    empty table gives an empty index.
    """
    spark = pages.sparkSession
    folder = folder or fresh_folder(spark, "archives")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("bigint"), "url", html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    shared = (pages.where(F.octet_length("html") >= LEAST_SHARED_BYTES)
              .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
              .where("n > 1 and first_id is not null"))
    # one payload may fill a third of the table, so its pages meet its first id in several tasks
    shared = shared.select("digest", "first_id", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    placed = (pages.withColumn("salt", (F.monotonically_increasing_id() % _SALTS).cast("int"))
              .join(shared, ["digest", "salt"], "left")
              .select("page_id", "url", "html", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(placed.mapInArrow(_write_rows(folder, date), _INDEX), "archive-index")


def joined_reads(places: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join places (file, offset, length), sorted, into reads: file, start, end and the places inside."""
    file, start, end, inside = None, 0, 0, []
    for name, offset, length in places:
        if name != file or offset > end + GAP_BYTES or offset + length > start + READ_BYTES:
            if inside:
                yield file, start, end, inside
            file, start, end, inside = name, offset, offset, []
        inside.append((offset, length))
        end = max(end, offset + length)
    if inside:
        yield file, start, end, inside


def _read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary()), ("stated_bytes", pa.int64()), ("stated_digest", pa.string())])
    places = ((r["file"], r["offset"], r["length"]) for batch in batches for r in batch.to_pylist())
    opened, source = None, None
    for file, start, end, inside in joined_reads(places):
        if file != opened:
            store, path = fs.FileSystem.from_uri(file)
            opened, source = file, store.open_input_file(path)
        data = source.read_at(end - start, start)
        records = [parse_record(data[offset - start:offset - start + length]) for offset, length in inside]
        yield from pa.Table.from_pylist(records, schema).to_batches()


def read_records(index: DataFrame) -> DataFrame:
    """The records that rows of an archive index name; filter the index to read fewer.

    `payload` is null for revisits, whose `stated_bytes` and `stated_digest`
    describe the payload of the page they refer to.
    """
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = (index.select("file", "offset", "length")
            .repartition(tasks, "file", F.floor(F.col("offset") / TASK_BYTES)).sortWithinPartitions("file", "offset"))
    return near.mapInArrow(_read_rows, _RECORD)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written to archives and read back: payload size, digest, and which page holds the payload."""
    records = read_records(write_archives(corpus_table(spark, base_dir, "pages")))
    return records.select(
        "page_id", F.coalesce(F.octet_length("payload"), "stated_bytes").cast("bigint").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "stated_digest").alias("payload_digest"), "record_type", "refers_to")
