"""Web pages as WARC archives that allow random access.

Crawlers often compress a whole archive as one gzip stream, which can only be
read from its start. :func:`normalise` inflates such a stream once, rewrites
every record as a gzip member of its own and records each member's place in an
offset index, after which any record can be read by itself.

Pages of equal content are stored once: the page with the largest id is a
``response`` and the others ``revisit`` it. Content below a size limit is always
stored. A null page is an empty one. Rows that repeat the largest id are all
responses; null ids sort below all others. An empty table gives no archives.

Tasks write archives under new names into a shared folder, and only files named
by the tables of :func:`write_streams` and :func:`normalise` count, so a task
that is run again leaves nothing wrong behind.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keylog.llm.common import cut, small_side
from keylog.session import fresh_dir, shuffle_partitions
from keylog.sources.logs import read_table

GZIP = 16 + zlib.MAX_WBITS
BLOCK = 1 << 20
STREAMS = "path string"
INDEX = "archive string, member_offset long, member_length long, record_id string"
PAGES = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
PAGE_URI = "urn:page:"


def open_folder(folder: str):
    """File system and path of a shared folder, made if absent. A path without a scheme is local."""
    from pyarrow import fs

    system, path = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
    system.create_dir(path, recursive=True)
    return system, path


def mark_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``digest`` (SHA-1 of the page) and ``refers_to``, the id of the page that stores its content."""
    content = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", content.alias("html"), F.sha1(content).alias("digest"))
    shared = (
        pages.filter(F.octet_length("html") >= least_bytes)
        .groupBy("digest").agg(F.max("page_id").alias("_stored"), F.count("*").alias("_pages"))
        .filter("_pages > 1").select(F.col("digest").alias("_digest"), "_stored")
    )
    shared = cut(shared)
    return (
        pages.join(small_side(shared), pages["digest"] == shared["_digest"], "left")
        .withColumn("refers_to", F.when(~F.col("_stored").eqNullSafe(F.col("page_id")), F.col("_stored")))
        .drop("_stored", "_digest")
    )


def record(page: dict, date: str) -> bytes:
    """One WARC record: a stored page, or a reference to the page of equal content."""
    body = page["html"].encode("utf-8", "surrogatepass")
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    block = http if revisit else http + body
    # A header value can't hold a line break.
    url = "".join((page["url"] or "").split("\r")).replace("\n", "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{PAGE_URI}{'' if page['page_id'] is None else page['page_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{page['digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head.insert(2, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.insert(3, f"WARC-Refers-To: <{PAGE_URI}{page['refers_to']}>")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_streams(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` as archives of one gzip stream each; returns a table of their paths."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name, out, squeeze = f"{path}/{uuid.uuid4().hex}.warc.gz", None, zlib.compressobj(1, wbits=GZIP)
        for batch in batches:
            for row in range(batch.num_rows):
                out = out or system.open_output_stream(name, compression=None)
                out.write(squeeze.compress(record(batch.slice(row, 1).to_pylist()[0], date)))
        if out:
            out.write(squeeze.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [name]})

    return cut(pages.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, STREAMS))


class RecordReader:
    """Records of an archive, read from a stream of its inflated bytes."""

    def __init__(self, parts: Iterator[bytes]):
        self.parts, self.held = parts, bytearray()

    def fill(self, size: int) -> bool:
        while len(self.held) < size:
            part = next(self.parts, None)
            if part is None:
                return False
            self.held += part
        return True

    def __iter__(self) -> Iterator[tuple[dict[str, str], bytes]]:
        """Each record's header fields and its bytes, header and closing blank lines included."""
        while self.fill(1):
            looked = 0
            while (end := self.held.find(b"\r\n\r\n", max(0, looked - 3))) < 0:
                looked = len(self.held)
                if not self.fill(looked + 1):
                    raise ValueError("the archive ends inside a record header")
            fields = header_fields(bytes(self.held[:end]))
            size = end + 4 + int(fields["content-length"]) + 4
            if not self.fill(size):
                raise ValueError("the archive ends inside a record")
            whole = bytes(self.held[:size])
            del self.held[:size]
            yield fields, whole


def header_fields(head: bytes) -> dict[str, str]:
    """Header lines after the first, by lower-case name."""
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def inflated(source) -> Iterator[bytes]:
    """The bytes of an open gzip file, in blocks, over all its members."""
    inflate = zlib.decompressobj(GZIP)
    while block := source.read(BLOCK):
        while block:
            part = inflate.decompress(block, BLOCK)
            if part:
                yield part
            if inflate.eof:
                block, inflate = inflate.unused_data, zlib.decompressobj(GZIP)
            else:
                block = inflate.unconsumed_tail
    if part := inflate.flush():
        yield part


def normalise(streams: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives with one gzip member per record; returns the offset index of all records.

    Each archive is inflated once, as a stream, and never held whole.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for name in batch.column("path").to_pylist():
                target, at, rows = f"{path}/{uuid.uuid4().hex}.warc.gz", 0, []
                with system.open_input_stream(name, compression=None) as source, system.open_output_stream(target, compression=None) as out:
                    for fields, whole in RecordReader(inflated(source)):
                        squeeze = zlib.compressobj(6, wbits=GZIP)
                        member = squeeze.compress(whole) + squeeze.flush()
                        out.write(member)
                        rows.append((target, at, len(member), fields["warc-record-id"].strip("<>")))
                        at += len(member)
                if not rows:
                    continue
                columns = zip(("archive", "member_offset", "member_length", "record_id"), zip(*rows))
                yield pa.RecordBatch.from_pydict({k: list(v) for k, v in columns})

    spread = streams.repartition(shuffle_partitions(streams.sparkSession), "path")
    return cut(spread.mapInArrow(rewrite, INDEX))


def read_records(index: DataFrame) -> DataFrame:
    """Read every indexed record by its own offset and describe the page it stands for.

    A stored page's size and digest are taken from its content.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        system, name, source = None, None, None
        for batch in batches:
            found = []
            for archive, at, size, _ in zip(*[c.to_pylist() for c in batch.columns]):
                if archive != name:
                    if source:
                        source.close()
                    system = system or fs.FileSystem.from_uri(root)[0]
                    name, source = archive, system.open_input_file(archive)
                source.seek(at)
                fields, whole = next(iter(RecordReader(iter([zlib.decompress(source.read(size), GZIP)]))))
                found.append(page_of(fields, whole))
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    root = shared_root(index.sparkSession)
    schema = pa.schema(
        [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
         ("record_type", pa.string()), ("refers_to", pa.int64())]
    )
    return index.mapInArrow(read, PAGES)


def shared_root(spark: SparkSession) -> str:
    """URI of the shared folder."""
    from keylog.session import state_root

    root = state_root(spark)
    return root if ":" in root.split("/")[0] else f"file://{root}"


def page_of(fields: dict[str, str], whole: bytes) -> dict:
    """The page that a record stands for."""
    block = whole[whole.index(b"\r\n\r\n") + 4 : -4]
    http, _, payload = block.partition(b"\r\n\r\n")
    stored = fields["warc-type"] == "response"
    page = lambda uri: int(number) if (number := uri.strip("<>").removeprefix(PAGE_URI)) else None
    return {
        "page_id": page(fields["warc-record-id"]),
        "payload_bytes": len(payload) if stored else int(header_fields(http)["content-length"]),
        "payload_digest": hashlib.sha1(payload).hexdigest() if stored else fields["warc-payload-digest"].removeprefix("sha1:"),
        "record_type": fields["warc-type"],
        "refers_to": None if stored else page(fields["warc-refers-to"]),
    }


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and describe each record as the normalised archives hold it."""
    pages = mark_revisits(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    folder = fresh_dir(spark, "warc")
    return read_records(normalise(write_streams(pages, f"{folder}/streams"), f"{folder}/archives"))
