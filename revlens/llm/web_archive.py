"""Write web pages to WARC archives, each different page once, and read archives back.

The archives depend on the pages alone, not on how the table or the cluster is laid out. Pages are dealt out by ranges of
their ids, one task a range; a range's records are written in order to files that roll when their compressed size would pass
a limit. Of pages with the same long payload, the one with the smallest id is stored and the others are `revisit` records that
name it. Headers, lengths and digests are made anew from the payloads.

A task writes its files under temporary names. When all have succeeded, the files of the attempts that count get their final
names, and the manifest, which lists them with their sizes and digests, makes the archive visible to readers. A stop before that
leaves nothing that readers look at.

Defined results: a null page counts as empty; a page without id is a response of its own kind and comes first; rows with the
smallest id of a payload are all responses; a null address has no header, and blanks and controls in addresses are written as %XX;
ids are whole numbers; an empty table makes an archive without files; other columns are not archived.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.numbering import numbered
from revlens.llm.store import stored

RANGE_BYTES = 128 << 20  #: payloads that one task archives, on average
LEAST_RANGES = 16  #: small tables are cut finer, but not below a megabyte
FILE_BYTES = 32 << 20  #: compressed size at which a file is followed by the next one
REVISIT_FROM = 100  #: bytes; shorter payloads are stored each time
UNDATED = "1970-01-01T00:00:00Z"
READ_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

FILES = "file string, made_as string, records long, bytes long, sha256 string"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, html string"
_PROFILE = b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that Spark names, and the folder's path there."""
    uri = re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _facts(pages: DataFrame) -> DataFrame:
    html = F.coalesce("html", F.lit(""))
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.sha2(html, 256).alias("digest"), F.octet_length(html).cast("long").alias("bytes"))


def revisits(facts: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) of the pages (page_id, digest, bytes) whose long payload an earlier page has."""
    long = facts.where(F.col("bytes") >= REVISIT_FROM).select("page_id", "digest")
    repeated = stored(long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1"), "repeated_payloads")
    often = facts.count() / 1000
    frequent = F.broadcast(repeated.where(F.col("copies") > often))  # fewer than 1000 rows
    rest = long.join(frequent, "digest", "left_anti").join(repeated.where(F.col("copies") <= often), "digest")
    both = long.join(frequent, "digest").unionByName(rest)
    return both.where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def _key(page_id: int | None, digest: str) -> tuple[bool, int, str]:
    return page_id is not None, page_id or 0, digest


def _bounds(facts: DataFrame) -> list[tuple]:
    """The first key of each range; ranges hold equally many pages."""
    pages, total = facts.agg(F.count("*"), F.sum("bytes")).first()
    ranges = max(1, -(-(total or 0) // min(RANGE_BYTES, max(1 << 20, (total or 0) // LEAST_RANGES))))
    firsts = numbered(facts.select("page_id", "digest"), ["page_id", "digest"]).where(F.col("index") % -(-max(1, pages) // ranges) == 0)
    return sorted(_key(r["page_id"], r["digest"]) for r in firsts.collect())  # one for each RANGE_BYTES of payload


def _headers(*fields: tuple[str, str | bytes | int | None]) -> bytes:
    return b"".join(b"%b: %b\r\n" % (k.encode(), v if isinstance(v, bytes) else str(v).encode()) for k, v in fields if v is not None)


def _record_id(page_id: int | None) -> bytes:
    return b"<urn:x-page:%b>" % (b"" if page_id is None else b"%d" % page_id)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC record: the page as the answer to a request, or without its payload if refers_to names another page."""
    answer = b"HTTP/1.1 200 OK\r\n" + _headers(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))) + b"\r\n"
    block = answer if refers_to is not None else answer + payload
    address = url and re.sub(rb"[\x00-\x20\x7f]", lambda c: b"%%%02X" % ord(c[0]), url.encode())
    head = b"WARC/1.1\r\n" + _headers(
        ("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _record_id(page_id)), ("WARC-Date", date), ("WARC-Target-URI", address),
        ("WARC-Payload-Digest", f"sha256:{digest}"), ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
        ("WARC-Profile", None if refers_to is None else _PROFILE), ("WARC-Refers-To", None if refers_to is None else _record_id(refers_to)),
        ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block)))
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


class _Files:
    """The files of one range, under names of this attempt."""

    def __init__(self, folder: str, of_range: int, most: int):
        (self.system, self.path), self.of_range, self.most = _file_system(folder), of_range, most
        self.stream, self.made = None, []

    def add(self, data: bytes) -> None:
        if self.stream and self.made[-1]["bytes"] + len(data) > self.most:
            self.close()
        if not self.stream:
            name = f"{self.of_range:07d}-{len(self.made):03d}.warc.gz"
            self.made.append({"file": name, "made_as": f"{name}.{uuid.uuid4().hex}", "records": 0, "bytes": 0})
            self.stream, self.digest = self.system.open_output_stream(f"{self.path}/{self.made[-1]['made_as']}", compression=None), hashlib.sha256()
        self.stream.write(data)
        self.digest.update(data)
        self.made[-1]["records"] += 1
        self.made[-1]["bytes"] += len(data)

    def close(self) -> None:
        if self.stream:
            self.stream.close()
            self.made[-1]["sha256"], self.stream = self.digest.hexdigest(), None


def write_archive(pages: DataFrame, folder: str, date: str = UNDATED, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Archive pages (page_id, url, html) in a new folder and return its manifest, a row per file."""
    spark = pages.sparkSession
    facts = stored(_facts(pages), "page_facts")
    bounds = spark.sparkContext.broadcast(_bounds(facts))

    @F.arrow_udf("int")
    def range_of(ids: pa.Array, digests: pa.Array) -> pa.Array:
        return pa.array([max(0, bisect_right(bounds.value, _key(i, d)) - 1) for i, d in zip(ids.to_pylist(), digests.to_pylist())], pa.int32())

    texts = pages.select(F.col("page_id").cast("long").alias("page_id"), F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"),
                         F.lit(None).cast("long").alias("refers_to"), F.lit(True).alias("is_page"), F.col("url").cast("string").alias("url"), "html")
    notes = revisits(facts).select("*", F.lit(False).alias("is_page"), F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"))
    # a revisit's note comes just before its page, so pages need no join of their own
    rows = (texts.unionByName(notes).withColumn("_range", range_of("page_id", "digest")).repartitionById(max(1, len(bounds.value)), "_range")
            .sortWithinPartitions("_range", "page_id", "digest", "is_page", "url"))
    _file_system(folder)[0].create_dir(_file_system(folder)[1], recursive=True)
    made_in = f"{folder}/making-{uuid.uuid4().hex}"
    _file_system(made_in)[0].create_dir(_file_system(made_in)[1])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, note = None, (None, None, None)
        for batch in batches:
            for page_id, digest, refers_to, is_page, url, html, of_range in zip(*(batch.column(c) for c in ("page_id", "digest", "refers_to", "is_page", "url", "html", "_range"))):
                page_id, digest = page_id.as_py(), digest.as_py()
                if not is_page.as_py():
                    note = page_id, digest, refers_to.as_py()
                    continue
                if files is None or files.of_range != of_range.as_py():
                    if files:
                        files.close()
                        yield pa.RecordBatch.from_pylist(files.made, schema=made_schema)
                    files = _Files(made_in, of_range.as_py(), file_bytes)
                files.add(record(page_id, url.as_py(), (html.as_py() or "").encode(), digest, note[2] if note[:2] == (page_id, digest) else None, date))
        if files:
            files.close()
            yield pa.RecordBatch.from_pylist(files.made, schema=made_schema)

    made_schema = pa.schema([("file", pa.string()), ("made_as", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())])
    made = stored(rows.mapInArrow(write, FILES), "archive_files")  # only attempts that count are listed

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (system, source), (_, target) = _file_system(made_in), _file_system(folder)
        for batch in batches:
            for file, made_as in zip(batch.column("file").to_pylist(), batch.column("made_as").to_pylist()):
                if system.get_file_info(f"{source}/{made_as}").type == fs.FileType.File:  # else an earlier attempt has moved it
                    system.move(f"{source}/{made_as}", f"{target}/{file}")
            yield batch

    named = stored(made.mapInArrow(rename, FILES).drop("made_as"), "named_files")
    named.coalesce(1).write.parquet(f"{folder}/manifest")  # a row per file; appears in one step
    system, path = _file_system(made_in)
    system.delete_dir(path)  # what lost attempts of this run have left
    return spark.read.schema(named.schema).parquet(f"{folder}/manifest")


def _members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The decompressed members of a gzip file, one at a time."""
    data = stream.read(READ_BYTES)
    while data:
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data if unpacker.eof else stream.read(READ_BYTES)
        yield b"".join(parts)
        data = data or stream.read(READ_BYTES)


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def parse_record(data: bytes) -> dict:
    """A record's row of RECORDS. Raises ValueError if its block or payload doesn't match its digests."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[:int(fields["content-length"])]
    answer, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    stored_here = fields["warc-type"] == "response"
    if fields["warc-block-digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}" or stored_here and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['warc-record-id']} is damaged")

    def page(field: str) -> int | None:
        number = fields.get(field, "").removeprefix("<urn:x-page:").removesuffix(">")
        return int(number) if number else None

    return {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"], "refers_to": page("warc-refers-to"),
            "payload_bytes": len(payload) if stored_here else int(_fields(answer)["content-length"]), "payload_digest": digest,
            "html": payload.decode() if stored_here else None}


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all files in the folder's manifest, with their pages (null for revisits) unless payloads is False."""
    files = spark.read.parquet(f"{folder}/manifest").select("file", "records")
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("html", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _file_system(folder)
        for batch in batches:
            for file, records in zip(*(batch.column(c).to_pylist() for c in ("file", "records"))):
                rows, size, seen = [], 0, 0
                with system.open_input_stream(f"{path}/{file}", compression=None) as stream:
                    for data in _members(stream):
                        rows.append(parse_record(data) if payloads else parse_record(data) | {"html": None})
                        size, seen = size + len(data), seen + 1
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                if seen != records:
                    raise ValueError(f"{file} holds {seen} records instead of {records}")
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return files.repartition(max(1, files.count()), "file").mapInArrow(read, RECORDS)
