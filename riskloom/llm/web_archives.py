"""Web archives (WARC) whose records can be read one by one.

Spark's text writer stores records as archives that are compressed as a whole,
like those of many crawlers: reaching one page means inflating all before it.
The normaliser inflates each such file once, as a stream, writes every record
again as a gzip member of its own, and notes in an index where it lies.
Readers take their records from there.

Tasks that are run again write files under new names.  Only the files of
finished tasks are in the index, so what a lost executor left is never read.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha256

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.columns import stored
from riskloom.llm.positions import numbered
from riskloom.session import checkpoint_dir
from riskloom.sources.tables import read_table

#: Text in one archive file, before compression.
ARCHIVE_BYTES = 32 << 20
#: Copies of shorter payloads are stored again, as a reference would save nothing.
LEAST_SHARED = 100
_PIECE = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
_RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _name(page_id: Column) -> Column:
    return F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")))


def warc_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One column, ``record``: each page as a WARC record without the two empty lines that end it.

    Of pages with equal HTML of at least 100 bytes only the one with the
    smallest id is a response; the others are revisits that refer to it.
    Pages that repeat this id along with the HTML are responses too.  Pages
    without an id refer to others but are referred to by none.  Null HTML is
    stored as an empty page, and a page without address under its id.
    """
    payload = F.coalesce(F.col(html).cast("string"), F.lit(""))
    rows = pages.select(F.col(page_id).cast("long").alias("id"), F.col(url).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))
    copies = numbered(rows.filter(F.col("size") >= LEAST_SHARED).select("id", "digest"), "digest", ["id"])
    copies = copies.filter(~F.col("id").eqNullSafe(F.col("leader"))).select(F.col("id").alias("copy"), F.col("digest").alias("same"), F.col("leader").alias("first")).distinct()
    copies = stored(copies, "copies")  # Spark then knows its size, and moves no page where it is small.
    rows = rows.join(copies, F.col("id").eqNullSafe(F.col("copy")) & (F.col("digest") == F.col("same")), "left")
    again = F.col("first").isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"))
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("payload")))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    refers = F.concat(line("WARC-Refers-To", F.concat(F.lit("<"), _name(F.col("first")), F.lit(">"))), line("WARC-Profile", F.lit(_PROFILE)))
    return rows.withColumn("block", block).select(F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.concat(F.lit("<"), _name(F.col("id")), F.lit(">"))), line("WARC-Date", F.lit(now)),
        line("WARC-Target-URI", F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), _name(F.col("id")))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))), F.when(again, refers).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")), line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"), F.col("block")).alias("record"))


def write_streams(records: DataFrame, path: str, mean_bytes: int) -> None:
    """Writes records, of ``mean_bytes`` each on average, as archives that are compressed as a whole."""
    most = max(1, ARCHIVE_BYTES // max(1, mean_bytes))
    records.write.option("maxRecordsPerFile", most).option("compression", "gzip").option("lineSep", "\r\n\r\n").text(path)


def _inflated(content: bytes) -> Iterator[bytes]:
    """The data of a gzip file of any number of members, in pieces of at most a megabyte or so."""
    at, piece, inflate = 0, b"", None
    while piece or at < len(content):
        if not piece:
            piece, at = content[at : at + _PIECE // 16], at + _PIECE // 16
        inflate = inflate or zlib.decompressobj(31)
        yield inflate.decompress(piece, _PIECE)
        piece = inflate.unused_data if inflate.eof else inflate.unconsumed_tail
        inflate = None if inflate.eof else inflate
    if inflate:
        yield inflate.flush()
        if not inflate.eof:
            raise ValueError("the archive ends within a gzip member")


def inflated_records(content: bytes) -> Iterator[bytes]:
    """The records of one compressed archive, read as a stream; raises ValueError if it ends within a record."""
    held, need = bytearray(), 0
    for piece in _inflated(content):
        held += piece
        at = 0
        while len(held) - at >= need:
            head = held.find(b"\r\n\r\n", at)
            if head < 0:
                break
            need = head + 8 - at + int(re.search(rb"(?im)^Content-Length:\s*(\d+)", held[at:head])[1])
            if len(held) - at >= need:
                yield bytes(held[at : at + need])
                at, need = at + need, 0
        del held[:at]
    if held:
        raise ValueError("the archive ends within a record")


def _place(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder; Hadoop writes local ones with a single slash."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def normalise(spark: SparkSession, streams: str, path: str) -> None:
    """Rewrites the archives in folder ``streams`` with one gzip member for each record.

    The new archives go to ``path``/archives and the index, a table of (file,
    offset, length) with a row for each record, to ``path``/index.
    """
    target = f"{path}/archives"

    def run(batches):
        files, folder = _place(target)
        files.create_dir(folder, recursive=True)
        for batch in batches:
            for content in batch.column(0):
                name, at, places = f"{uuid.uuid4().hex}.warc.gz", 0, []
                with files.open_output_stream(f"{folder}/{name}", compression=None) as out:
                    for record in inflated_records(content.as_py()):
                        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                        member = pack.compress(record) + pack.flush()
                        out.write(member)
                        places.append((name, at, len(member)))
                        at += len(member)
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*places) if places else [()] * 3, _INDEX.types)], schema=_INDEX)

    whole = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(streams).select("content")
    whole.mapInArrow(run, "file string, offset long, length long").write.parquet(f"{path}/index")


def _page(name: bytes | None) -> int | None:
    """The page id in a record name."""
    return None if name is None or name.endswith(b":none>") else int(name[len("<urn:page:") : -1])


def _fields(record: bytes, payloads: bool) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    named = {k.lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    http, _, payload = block[:-4].partition(b"\r\n\r\n")
    kind, stated = named[b"warc-type"].decode(), named[b"warc-payload-digest"].partition(b":")[2].decode()
    if kind == "response" and sha256(payload).hexdigest() != stated:
        raise ValueError(f"the payload of {named[b'warc-record-id'].decode()} is damaged")
    size = int(re.search(rb"(?im)^Content-Length:\s*(\d+)", http)[1])
    url = named[b"warc-target-uri"].decode()
    return (_page(named[b"warc-record-id"]), None if url.startswith("urn:page:") else url, size, stated, kind, _page(named.get(b"warc-refers-to")),
            payload if payloads and kind == "response" else None)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record in the index of ``path``: page_id, url, payload_bytes, payload_digest, record_type, refers_to and payload.

    Size and digest are those of the full payload, also for revisits, whose
    payload itself is null: it is that of the page they refer to.  Without
    ``payloads`` the column is null throughout.  A payload that does not fit
    its digest raises an error.
    """
    index = spark.read.schema("file string, offset long, length long").parquet(f"{path}/index")
    source = f"{path}/archives"

    def run(batches):
        files, folder = _place(source)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        opened, archive = None, None
        for batch in batches:
            for few in (batch.slice(k, 256) for k in range(0, len(batch), 256)):
                found = []
                for name, at, length in zip(*(c.to_pylist() for c in few.columns)):
                    if name != opened:
                        opened, archive = name, files.open_input_file(f"{folder}/{name}")
                    found.append(_fields(zlib.decompress(archive.read_at(length, at), 31), payloads))
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*found), schema.types)], schema=schema)

    return index.mapInArrow(run, _RECORDS)


def archived_pages(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Archives all web pages (in ``out``, by default a new folder of the shared checkpoint folder) and lists what the archives hold."""
    pages = read_table(spark, sf_dir, "pages")
    path = out or f"{checkpoint_dir(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
    size = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    write_streams(warc_records(pages), f"{path}/streams", int(size))
    normalise(spark, f"{path}/streams", path)
    return read_archives(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
