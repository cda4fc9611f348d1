"""Web archives: writing pages as WARC records and making archives seekable.

Crawlers often compress a whole archive as one gzip stream, which can only be
read from its beginning.  The normaliser inflates each such stream once, writes
every record as a gzip member of its own, and puts an index of their offsets
beside the archive, so that any record can be read alone.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import scratch_path
from marquee.sources.tables import load

_PIECE = 1 << 20  # bytes of a record held at once while it is copied
_BATCH = 16 << 20  # payload bytes after which a reader hands on its records
_RECORD = ["id", "refers_to", "type", "uri", "digest", "payload_bytes", "payload"]


def base32_sha1(text: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base32, as archives write it."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(text), at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, id_col: str, url_col: str, payload_col: str,
                   min_bytes: int = 0) -> None:
    """Write one WARC record per row, each partition as one gzip stream.

    Of records with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest id is a response, and the others are revisits that name it
    instead of repeating the payload.  A null payload is empty.  A row with a
    null id is always a response.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.regexp_replace(url_col, r"[\x00-\x20]", "").alias("url"),
                        F.coalesce(payload_col, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload"))).withColumn("size", F.octet_length("payload"))
    latest = (rows.where(F.col("size") >= min_bytes).groupBy("digest")
              .agg(F.max("id").alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(latest, "digest", "left").withColumn("revisit", F.coalesce(F.col("id") < F.col("latest"), F.lit(False)))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("payload")))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.format_string("WARC-Record-ID: <urn:record:%s>", F.coalesce(F.col("id").cast("string"), F.lit(""))),
        F.lit(f"WARC-Date: {now}"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(F.col("revisit"), F.format_string("WARC-Refers-To: <urn:record:%s>", F.col("latest").cast("string"))),
        F.when(F.col("revisit"), "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
    ]
    record = F.concat(F.concat_ws("\r\n", *fields), F.lit("\r\n\r\n"), F.col("block"))
    (rows.withColumn("block", block).select(record)
     .write.option("compression", "gzip").option("lineSep", "\r\n\r\n").text(path))


def _open(path: str):
    """File system and path of a URI as Spark writes it."""
    from pyarrow import fs
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _head(stream) -> dict[str, str]:
    """Fields of the next record's head, names in lower case; empty at the end of the stream."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    fields = {"": line.decode().strip()} if line else {}
    while line and (line := stream.readline()).strip():
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _normalise(source: str, target: str) -> int:
    """Rewrite one archive with its index; returns the number of records.

    Both files appear under their names only when they are complete, so a task
    that is lost and run again leaves nothing half-written.
    """
    system, path = _open(source)
    out_system, out = _open(target)
    temporary = f"{out}.{uuid.uuid4().hex}"
    index, at = [], 0
    with system.open_input_stream(path, compression=None) as raw, \
            io.BufferedReader(gzip.GzipFile(fileobj=raw), _PIECE) as stream, \
            out_system.open_output_stream(temporary, compression=None) as file:
        while fields := _head(stream):
            member = zlib.compressobj(6, zlib.DEFLATED, 31)
            head = [fields.pop(""), *(f"{name}: {value}" for name, value in fields.items())]
            size = file.write(member.compress("\r\n".join([*head, "", ""]).encode()))
            left = int(fields["content-length"])
            while left:
                piece = stream.read(min(left, _PIECE))
                if not piece:
                    raise EOFError(f"{source} ends inside a record")
                left -= len(piece)
                size += file.write(member.compress(piece))
            size += file.write(member.compress(b"\r\n\r\n") + member.flush())
            index.append({"offset": at, "length": size, "type": fields["warc-type"], "id": fields["warc-record-id"],
                          "uri": fields.get("warc-target-uri")})
            at += size
    with out_system.open_output_stream(f"{temporary}.index", compression=None) as file:
        file.write("".join(json.dumps({"archive": target, **entry}) + "\n" for entry in index).encode())
    out_system.move(temporary, out)
    out_system.move(f"{temporary}.index", re.sub(r"\.warc\.gz$", ".index.json", out))
    return len(index)


def normalise_archives(spark: SparkSession, source: str, target: str) -> int:
    """Rewrite all gzip archives of folder ``source`` into ``target``, one task each.

    Returns the number of records.  Archives that already hold one member per
    record are read alike.  ``target`` must be a new folder that all executors
    can reach; each archive gets an index file beside it.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    paths = [row.path for row in files.collect()]
    system, folder = _open(target)
    system.create_dir(folder)
    if not paths:
        return 0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                name = re.sub(r"(\.txt|\.warc)?\.gz$", ".warc.gz", path.rsplit("/", 1)[-1])
                yield pd.DataFrame({"records": [_normalise(path, f"{target}/{name}")]})

    names = spark.createDataFrame([(p,) for p in paths], "path string").repartition(len(paths))
    return names.mapInPandas(run, "records long").agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]


def read_archives(spark: SparkSession, path: str, batch_bytes: int = _BATCH) -> DataFrame:
    """Records of normalised archives, each read at the offset that the index gives.

    Returns ``id`` and ``refers_to`` (as text, null if missing), ``type``, ``uri``,
    ``digest``, ``payload_bytes`` (of the full payload, also for a revisit) and
    ``payload`` (null for a revisit).  A task hands its records on in batches of
    about ``batch_bytes``, however many the index lists together.
    """
    index = (spark.read.schema("archive string, offset long, length long")
             .option("pathGlobFilter", "*.index.json").json(path))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, entries in batch.groupby("archive", sort=False):
                system, name = _open(archive)
                rows, held = [], 0
                with system.open_input_file(name) as file:
                    for offset, length in zip(entries["offset"].tolist(), entries["length"].tolist()):
                        file.seek(offset)
                        stream = io.BytesIO(gzip.decompress(file.read(length)))
                        head, http = _head(stream), _head(stream)
                        payload = None if head["warc-type"] == "revisit" else stream.read(int(http["content-length"])).decode()
                        rows.append((_name(head["warc-record-id"]), _name(head.get("warc-refers-to")), head["warc-type"],
                                     head.get("warc-target-uri"), head["warc-payload-digest"].removeprefix("sha1:"),
                                     int(http["content-length"]), payload))
                        held += len(payload or "")
                        if held >= batch_bytes:
                            yield pd.DataFrame(rows, columns=_RECORD, dtype=object)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=_RECORD, dtype=object)

    return index.mapInPandas(run, "id string, refers_to string, type string, uri string, digest string, "
                                  "payload_bytes long, payload string")


def _name(record_id: str | None) -> str | None:
    return record_id[len("<urn:record:"):-1] or None if record_id else None


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, make the archives seekable, and list the records read back from them."""
    folder = scratch_path(spark, "archives")
    write_archives(load(spark, data_dir, "pages"), f"{folder}/streams", "page_id", "url", "html")
    normalise_archives(spark, f"{folder}/streams", f"{folder}/records")
    found = read_archives(spark, f"{folder}/records")
    return found.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
                        F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"), "uri")
