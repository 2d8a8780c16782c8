"""WARC archives: writing pages, making monolithic gzip files seekable, and reading records by offset.

An archive compressed as one gzip stream can only be read from its start. The
normaliser inflates such a file once, writes every record as a gzip member of
its own, and keeps an index of offsets beside the archives, by which any task
can fetch any record.
"""

from __future__ import annotations

import gzip
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsight.llm.common import new_folder
from loadsight.sources.tables import table_path

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20
SPLIT_BYTES = 32 << 20  # of an archive, read by one task
INDEX = ("record_id string, record_type string, refers_to string, payload_digest string, archive string, "
         "offset long, length long")
FIELDS = {"record_id": "warc-record-id", "record_type": "warc-type", "refers_to": "warc-refers-to",
          "payload_digest": "warc-payload-digest"}


def base32_sha1(value: Column) -> Column:
    """SHA-1 of a string or binary column as 32 upper-case base32 letters."""
    digits = F.sha1(value)
    groups = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html", least_bytes: int = 0) -> None:
    """Write one WARC record per page into new monolithic gzip files in ``folder``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest id is a response, and the others are revisits that refer to it
    and hold the HTTP header but no payload. Null payloads count as empty; a page without an id is
    always a response. An empty table gives archives without records.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.regexp_replace(F.coalesce(url_column, F.lit("")), r"[\r\n]", "").alias("url"),
                        F.coalesce(html_column, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload")))
    firsts = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
              .agg(F.min("id").alias("first_id"), F.count("*").alias("pages")).where("pages > 1"))
    joined = rows.join(firsts, "digest", "left")
    revisit = F.coalesce(F.col("id") != F.col("first_id"), F.lit(False))

    def name(value: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(value.cast("string"), F.lit("")), F.lit(":"), F.col("digest"), F.lit(">"))

    block = F.concat(F.lit(HTTP_HEAD), F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"), F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first_id")), F.lit(f"\r\nWARC-Profile: {SAME_PAYLOAD}"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    # The writer ends each row with a line feed, the last byte of the record.
    joined.select(F.concat(head, F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))).write.option("compression", "gzip").text(folder)


def _open_store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def inflate(stream) -> Iterator[bytes]:
    """Inflate a gzip file of one or more members piece by piece."""
    decoder, started = zlib.decompressobj(31), False
    while data := stream.read(CHUNK):
        full = False
        while data or full:
            started = True
            piece = decoder.decompress(data, CHUNK)
            if piece:
                yield piece
            data, full = decoder.unconsumed_tail, len(piece) == CHUNK
            if decoder.eof:
                data, full, started = decoder.unused_data, False, False
                decoder = zlib.decompressobj(31)
    if started:
        raise ValueError("the archive ends within a gzip member")


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Cut an inflated archive into records: the header's fields, and the record's bytes as they stand."""
    held = bytearray()
    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            if (piece := next(pieces, None)) is None:
                if held.strip():
                    raise ValueError("the archive ends within a record's header")
                return
            held += piece
        lines = held[:end].decode("utf-8", "replace").split("\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        size = end + 4 + int(fields["content-length"]) + 4
        while len(held) < size:
            if (piece := next(pieces, None)) is None:
                raise ValueError("the archive ends within a record")
            held += piece
        yield fields, bytes(held[:size])
        del held[:size]


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite every ``*.gz`` archive of ``source`` into ``target`` with one gzip member per record.

    Returns the index, which is written as Parquet in ``target/index``: record
    id, type, referred record, payload digest, archive, offset and length. A
    task holds one record at a time. An archive appears under its name only
    once it is complete, so a task that runs again replaces its own work.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _open_store(target)
        store.create_dir(folder, recursive=True)
        for batch in batches:
            for path in batch["path"].to_pylist():
                name = posixpath.basename(path)
                columns: dict[str, list] = {x: [] for x in (*FIELDS, "offset", "length")}
                origin, file = _open_store(path)
                unfinished, offset = f"{folder}/.{name}.{uuid.uuid4().hex}", 0
                with origin.open_input_stream(file, compression=None) as stream, store.open_output_stream(
                        unfinished, compression=None) as out:
                    for fields, record in records(inflate(stream)):
                        member = gzip.compress(record, mtime=0)
                        out.write(member)
                        for column, field in FIELDS.items():
                            columns[column].append(fields.get(field))
                        columns["offset"].append(offset)
                        columns["length"].append(len(member))
                        offset += len(member)
                store.move(unfinished, f"{folder}/{name}")
                kinds = [pa.string()] * len(FIELDS) + [pa.int64()] * 2
                arrays = [pa.array(x, kind) for x, kind in zip(columns.values(), kinds)]
                arrays.insert(len(FIELDS), pa.array([f"{target}/{name}"] * len(arrays[0]), pa.string()))
                yield pa.RecordBatch.from_arrays(arrays, names=[*FIELDS, "archive", "offset", "length"])

    files.repartition(max(1, files.count())).mapInArrow(run, INDEX).write.parquet(f"{target}/index")
    return spark.read.schema(INDEX).parquet(f"{target}/index")


def _stated_size(http_head: bytes) -> int | None:
    """The payload's size by an HTTP header; None where it tells none."""
    found = re.search(rb"(?im)^content-length:[ \t]*(\d+)", http_head)
    return int(found[1]) if found else None


def read_records(index: DataFrame) -> DataFrame:
    """Fetch records by offset: id, type, referred record, ``payload`` (binary), ``payload_bytes`` and ``payload_digest``.

    A revisit has no payload. Its size and digest are those that the record
    states for the payload it stands for, so it can be read without the record
    that it refers to. The digest of a response is the stated one too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part, payloads, sizes = batch.slice(start, 200), [], []
                for kind, archive, offset, length in zip(*(part[x].to_pylist() for x in ("record_type", "archive", "offset", "length"))):
                    if archive != name:
                        store, path = _open_store(archive)
                        name, file = archive, store.open_input_file(path)
                    record = gzip.decompress(file.read_at(length, offset))
                    _, http_head, payload, *_ = [*record[:-4].split(b"\r\n\r\n", 2), b"", b""]
                    payloads.append(None if kind == "revisit" else payload)
                    sizes.append(_stated_size(http_head) if kind == "revisit" else len(payload))
                yield pa.RecordBatch.from_arrays([*(part[x] for x in ("record_id", "record_type", "refers_to", "payload_digest")),
                                                  pa.array(payloads, pa.binary()), pa.array(sizes, pa.int64())],
                                                 names=["record_id", "record_type", "refers_to", "payload_digest", "payload",
                                                        "payload_bytes"])

    split = F.floor(F.col("offset") / SPLIT_BYTES)
    return (index.repartition("archive", split).sortWithinPartitions("archive", "offset")
            .mapInArrow(run, "record_id string, record_type string, refers_to string, payload_digest string, payload binary, "
                             "payload_bytes long"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every stored page, normalise the archives, and tell what their records hold."""
    folder = new_folder(spark, "warc")
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), f"{folder}/monolithic")
    found = read_records(normalise(spark, f"{folder}/monolithic", f"{folder}/records"))

    def page(name: str) -> Column:
        return F.nullif(F.split(name, ":")[2], F.lit("")).cast("long")

    stated = F.replace(F.col("payload_digest"), F.lit("sha1:"), F.lit(""))
    return found.select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(base32_sha1(F.col("payload")), stated).alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"))
