"""Web pages as WARC files with a two-level index of their URLs.

Pages are sorted by URL key: the host's parts in reverse, then the rest, so that a site's pages lie together. Each
task writes its range of keys as one ``.warc.gz`` file, a gzip member per record, and as an index file next to it:
lines of key, offset and length in compressed blocks. The directory, a Parquet table in key order, has one
row per block with its first and last key. A search finds the blocks in the directory, the lines in a block by
bisection, and reads only the bytes of the records wanted.

Equal payloads of at least ``MIN_REVISIT_BYTES`` are stored once, with the page of the smallest id; the other pages get revisit
records, which refer to it. Rows that repeat the smallest id each store their payload.

Null payloads are empty. Pages without a URL have the empty key and an invented target URI; pages without an id
are stored, and nothing refers to them. An empty table gives an archive without records. Other columns are ignored.

Files are written where the archive's path points, through the file systems that pyarrow knows, so every executor
must reach it. A task that is run again writes new files; the directory names only those of the run that counted.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrow import SLICE_BYTES, map_batches, slices

MIN_REVISIT_BYTES = 100
BLOCK_LINES, BLOCK_BYTES = 3000, 16 << 20  # an index block ends at either, so that reading it takes bounded memory
SALTS = 32
TASK_BYTES = 64 << 20
DIRECTORY = pa.schema([("first_key", pa.string()), ("last_key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_bytes", pa.int64())])
RECORDS = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)
GZIP = 16 + zlib.MAX_WBITS


def url_key(url: Column) -> Column:
    """The host's parts in reverse, ``)``, then port, path and query: ``https://www.a.example/b?c`` becomes ``example,a)/b?c``.

    White space and control characters become ``%20``, so that a key fits on a line.
    """
    rest = F.regexp_replace(url, r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?|#.*", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?#:]*", 0)), r"^www\.", "")
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(rest, r"^[^/?#:]*", ""))
    return F.coalesce(F.regexp_replace(key, r"[\x00-\x20\x7F]+", "%20"), F.lit(""))


def storage(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    scheme, colon, rest = path.partition(":")
    if colon and scheme == "file":
        return FileSystem.from_uri("/" + rest.lstrip("/"))
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def record(page: dict, first: int | None, digest: str, date: str) -> bytes:
    """A response with its payload, or a revisit of page ``first`` without it."""
    payload = (page["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = lambda i: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{i}')}>"
    url = f"urn:page:{page['page_id']}" if page["url"] is None else quote(page["url"], safe="!#$%&'()*+,/:;=?@[]~")
    head = {"WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": name(page["page_id"]), "WARC-Date": date, "WARC-Target-URI": url}
    head |= {"WARC-Payload-Digest": f"sha256:{digest}", "Page-ID": "" if page["page_id"] is None else page["page_id"]}
    if first is not None:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": name(first), "Refers-To-Page-ID": first}
        payload = b""
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + len(payload)}
    return b"".join([b"WARC/1.1\r\n", *[f"{k}: {v}\r\n".encode() for k, v in head.items()], b"\r\n", http, payload, b"\r\n\r\n"])


def headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])


def parse(member: bytes) -> tuple:
    """A stored record as a row of ``RECORDS`` and its payload; the digest of a stored payload is worked out anew."""
    head, http, payload = zlib.decompress(member, GZIP).split(b"\r\n\r\n", 2)
    head, http = headers(head), headers(http)
    number = lambda name: int(head[name]) if head.get(name) else None
    kind, digest = head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha256:")
    payload = payload[:-4] if kind == "response" else None
    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {head['WARC-Record-ID']} is damaged")
    return number("Page-ID"), head["WARC-Target-URI"], kind, number("Refers-To-Page-ID"), int(http["Content-Length"]), digest, payload


def revisits(pages: DataFrame) -> DataFrame:
    """Pages whose payload a smaller id has too: ``key``, ``page_id``, the payload's ``digest`` and ``first``, that id.

    A payload that very many pages share is dealt to ``SALTS`` groups, each with a copy of its first id.
    """
    long = pages.filter((F.octet_length("html") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull()).select("key", "page_id", F.sha2("html", 256).alias("digest"))
    firsts = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).filter("first < last")
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    salted = long.withColumn("salt", F.pmod(F.xxhash64("page_id", "key"), F.lit(SALTS)).cast("int"))
    return salted.join(firsts.select("digest", "first", salts), ["digest", "salt"]).filter("page_id > first").select("key", "page_id", "digest", "first").distinct()


def write_files(rows: Iterator[dict], store: FileSystem, path: str, date: str) -> Iterator[tuple]:
    """Write rows, which come in key order, as one WARC file with its index; return a directory row per block.

    Rows with ``first`` come just before the page they concern and say whose payload it repeats.
    """
    row, name = next(rows, None), uuid.uuid4().hex
    if row is None:
        return
    store.create_dir(path)
    of, firsts, lines, start, at, block_at = None, {}, [], 0, 0, 0
    with store.open_output_stream(f"{path}/{name}.warc.gz", compression=None) as archive, store.open_output_stream(f"{path}/{name}.index", compression=None) as index:
        while row is not None:
            if of != (row["key"], row["page_id"]):
                of, firsts = (row["key"], row["page_id"]), {}
            if row["first"] is not None:
                firsts[row["digest"]] = row["first"]
                row = next(rows, None)
                continue
            digest, pack = hashlib.sha256(row["html"].encode()).hexdigest(), zlib.compressobj(wbits=GZIP)
            member = pack.compress(record(row, firsts.get(digest), digest, date)) + pack.flush()
            archive.write(member)
            lines.append((row["key"], at, len(member)))
            at += len(member)
            row = next(rows, None)
            if row is None or len(lines) >= BLOCK_LINES or at - start >= BLOCK_BYTES:
                block = zlib.compress("\n".join(f"{key}\t{offset}\t{length}" for key, offset, length in lines).encode())
                index.write(block)
                yield lines[0][0], lines[-1][0], name, block_at, len(block), at - start
                lines, start, block_at = [], at, block_at + len(block)


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write all pages as WARC files below ``path``, a new folder, with their index."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slices(batches, "html") for row in batch.to_pylist())
        blocks = list(write_files(rows, *storage(path), date))
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*blocks) if blocks else [[]] * len(DIRECTORY), DIRECTORY)], schema=DIRECTORY)

    rows = pages.select(url_key(F.col(url)).alias("key"), F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    rows = rows.unionByName(revisits(rows), allowMissingColumns=True)
    order = [F.col("key"), F.col("page_id")]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order, F.col("first").desc_nulls_last())
    map_batches(placed, write, "first_key string, last_key string, file string, offset long, length long, record_bytes long").write.parquet(f"{path}/directory")


def read_lines(block: bytes, wanted: list[str] | None) -> list[tuple[int, int]]:
    """Offset and length of a block's records, or of those with one of the ``wanted`` keys."""
    lines = [line.split("\t") for line in zlib.decompress(block).decode().split("\n")]
    if wanted is not None:
        keys = [line[0] for line in lines]
        lines = [line for key in wanted for line in lines[bisect_left(keys, key) : bisect_right(keys, key)]]
    return [(int(offset), int(length)) for _, offset, length in lines]


def read_archive(spark: SparkSession, path: str, urls: list[str] | None = None, with_payload: bool = True) -> DataFrame:
    """The records of an archive, or only those of ``urls``, with their payloads as stored (null for revisits).

    URLs match when their keys do, so the scheme, ``www.`` and the fragment don't matter.
    """
    directory, wanted = spark.read.parquet(f"{path}/directory"), None
    if urls is not None:
        keys = spark.createDataFrame([(u,) for u in urls], "url string").select(url_key(F.col("url"))).distinct()
        wanted = sorted(r[0] for r in keys.collect())  # the caller's own list
        directory = directory.filter((F.col("first_key") <= (wanted or [""])[-1]) & (F.col("last_key") >= (wanted or [""])[0]))
    size = directory.agg(F.coalesce(F.sum("record_bytes"), F.lit(0))).first()[0]
    tasks = max(spark.sparkContext.defaultParallelism, -(-size // TASK_BYTES))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = storage(path)
        for block in (row for batch in batches for row in batch.to_pylist()):
            near = wanted and wanted[bisect_left(wanted, block["first_key"]) : bisect_right(wanted, block["last_key"])]
            if wanted is not None and not near:
                continue
            with store.open_input_file(f"{folder}/{block['file']}.index") as index:
                places = read_lines(index.read_at(block["length"], block["offset"]), near)
            with store.open_input_file(f"{folder}/{block['file']}.warc.gz") as archive:
                rows, held = [], 0
                for place, (offset, length) in enumerate(places, 1):
                    rows.append(parse(archive.read_at(length, offset))[: 7 if with_payload else 6])
                    held += rows[-1][4] if with_payload else 0
                    if held >= SLICE_BYTES or place == len(places):
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), RECORDS)], schema=pa.schema(list(RECORDS)[: len(rows[0])]))
                        rows, held = [], 0

    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
    return map_batches(directory.repartitionByRange(tasks, "file", "offset"), read, schema + (", payload binary" if with_payload else ""))
