"""WARC archives: write pages, normalise whole-file gzip streams, read records by offset.

Archives that were compressed as one gzip stream can only be read from the start. The normaliser
inflates such a stream once, writes each record as a gzip member of its own, and puts an index of
the members' offsets beside the archive, so later readers fetch any record directly.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.text import broadcast_up_to, column

BREAK = "\r\n\r\n"
RECORD_ID = "urn:page:"
INDEX = "archive string, offset long, length long, record_id string"


def with_revisits(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", least_bytes: int = 1000) -> DataFrame:
    """Add ``payload_bytes``, ``payload_digest`` and ``refers_to``.

    Of pages with equal payloads of at least ``least_bytes``, all but the one with the greatest id
    refer to that one. Only one row for each repeated payload is joined back.
    """
    payload = F.coalesce(column(html_col), F.lit(""))
    known = pages.withColumns({"payload_bytes": F.octet_length(payload).cast("long"), "payload_digest": F.sha1(payload)})
    repeated = known.where(F.col("payload_bytes") >= least_bytes).groupBy(F.col("payload_digest").alias("_digest")) \
        .agg(F.max(column(id_col)).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return known.join(broadcast_up_to(100_000, repeated), F.col("payload_digest") == F.col("_digest"), "left") \
        .withColumn("refers_to", F.when(column(id_col) != F.col("_first"), F.col("_first"))).drop("_digest", "_first")


def record(id_col: str, url_col: str, html_col: str, date: str) -> Column:
    """A WARC record as text; a revisit names the full payload's size and digest but does not repeat it."""
    revisit = F.col("refers_to").isNotNull()

    def name(page: Column) -> Column:
        return F.concat(F.lit(f"<{RECORD_ID}"), page.cast("string"), F.lit(">"))

    uri = F.regexp_replace(column(url_col), r"\s", "%20")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        F.concat(F.lit("WARC-Record-ID: "), name(F.coalesce(column(id_col).cast("string"), F.lit("")))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Refers-To: "), name(F.col("refers_to"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.concat(F.lit("X-Payload-Length: "), F.col("payload_bytes")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes"))),
    ]
    body = F.when(revisit, F.lit("")).otherwise(F.coalesce(column(html_col), F.lit("")))
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(BREAK), body)


def write_archives(pages: DataFrame, target: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 1000, date: str = "2024-01-01T00:00:00Z", records_per_file: int = 50_000) -> None:
    """Write pages as WARC files, each compressed as one gzip stream.

    Payloads are the pages' HTML in UTF-8, empty for NULL. A NULL id becomes an empty record name
    and a NULL URL leaves out that header line.
    """
    with_revisits(pages, id_col, html_col, least_bytes).select(record(id_col, url_col, html_col, date).alias("value")) \
        .write.option("compression", "gzip").option("lineSep", BREAK).option("maxRecordsPerFile", records_per_file).text(target)


def records(stream: Iterator[bytes]) -> Iterator[bytes]:
    """Cut a stream into records by their content lengths; line ends between records are skipped."""
    buffer, need = bytearray(), 0
    for chunk in stream:
        buffer += chunk
        while len(buffer) >= need:
            if not need:
                buffer = buffer.lstrip(b"\r\n")
            if (end := buffer.find(BREAK.encode())) < 0:
                break
            need = end + 8 + int(header(bytes(buffer[:end]))["content-length"])
            if len(buffer) < need:
                break
            yield bytes(buffer[:need])
            del buffer[:need]
            need = 0
    if buffer.strip():
        raise ValueError(f"archive ends within a record: {bytes(buffer[:80])!r}")


def header(block: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = block.decode("utf-8", "replace").strip().split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def open_store(uri: str):
    """The file system and path of a URI or an absolute path."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(uri)


def folder_of(spark: SparkSession, source: str) -> str:
    """The path of a source without its scheme, up to the first wildcard."""
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    whole = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath()
    return re.split(r"/[^/]*[*?\[{]", whole)[0].rstrip("/")


def archive_name(uri: str, folder: str) -> str:
    """A file name without ``.warc.gz`` for the archive at ``uri``; different for each file below ``folder``.

    Folders are part of the name. One that lacks the suffix gets a plus sign, which no other name holds.
    """
    path = unquote(urlsplit(uri).path)
    inner = path.removeprefix(folder + "/") if path != folder else path.rsplit("/", 1)[-1]
    name = quote(inner.lstrip("/"), safe="")
    return name.removesuffix(".warc.gz") if name.endswith(".warc.gz") else name + "+"


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite whole-file gzip archives with a gzip member per record; return the index.

    Spark inflates each file once, as a stream, so archives may be of any size. Next to every
    archive, named by its path below ``source``, ``target`` gets a tab-separated ``.idx`` file: archive, offset, length, record id. Each
    attempt of a task writes under a name of its own and renames the files when they are complete,
    so a repeated task leaves whole files. ``target`` must be a store that pyarrow opens on every
    executor. An empty folder of archives gives an empty index.
    """
    store, folder = open_store(target)
    store.create_dir(folder, recursive=True)
    origin = folder_of(spark, source)

    def pack(name: str, stream: Iterator[bytes]) -> int:
        store, folder = open_store(target)
        path, attempt = f"{folder}/{name}.warc.gz", f".{TaskContext.get().taskAttemptId()}.part"
        count = offset = 0
        with store.open_output_stream(path + attempt, compression=None) as archive, \
                store.open_output_stream(f"{path}.idx{attempt}", compression=None) as index:
            for item in records(stream):
                member = gzip.compress(item, 6, mtime=0)
                name_ = header(item[:item.index(BREAK.encode())]).get("warc-record-id", "")
                archive.write(member)
                index.write(f"{name}.warc.gz\t{offset}\t{len(member)}\t{name_}\n".encode())
                offset, count = offset + len(member), count + 1
        store.move(path + attempt, path)
        store.move(f"{path}.idx{attempt}", f"{path}.idx")
        return count

    def run(batches):
        pending = ((path, piece) for batch in batches
                   for path, piece in zip(batch["path"].to_pylist(), batch["piece"], strict=True))
        ahead = next(pending, None)
        while ahead:
            path = ahead[0]

            def stream(path=path):
                nonlocal ahead
                while ahead and ahead[0] == path:
                    yield ahead[1].as_py() + BREAK.encode()
                    ahead = next(pending, None)

            yield pa.RecordBatch.from_pydict({"records": pa.array([pack(archive_name(path, origin), stream())], pa.int64())})

    pieces = spark.read.option("lineSep", BREAK).text(source) \
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("piece"))
    pieces.mapInArrow(run, "records long").write.format("noop").mode("overwrite").save()
    return read_index(spark, target)


def read_index(spark: SparkSession, target: str) -> DataFrame:
    """The offset index of all archives in a folder."""
    return spark.read.option("pathGlobFilter", "*.idx").option("sep", "\t").option("quote", "").schema(INDEX).csv(target)


def read_records(index: DataFrame, target: str, task_bytes: int = 32 << 20) -> DataFrame:
    """Fetch the indexed records: ``record_id``, ``record_type``, ``refers_to``, ``uri``, ``payload``
    (binary, NULL for revisits), ``payload_bytes`` and ``payload_digest`` of the full payload.

    Every task reads members that lie near each other, about ``task_bytes`` of them.
    """
    schema = "record_id string, record_type string, refers_to string, uri string, payload binary, payload_bytes long, payload_digest string"

    def run(batches):
        store, folder = open_store(target)
        for batch in batches:
            rows = sorted(zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length")), strict=True))
            name, file, out, held = None, None, [], 0
            for archive, offset, length in rows:
                if archive != name:
                    name, file = archive, store.open_input_file(f"{folder}/{archive}")
                item = zlib.decompress(file.read_at(length, offset), 31)
                end = item.index(BREAK.encode())
                fields, payload = header(item[:end]), item[end + 4:-4]
                if fields["warc-type"] == "revisit":
                    size, digest, payload = int(fields["x-payload-length"]), fields["warc-payload-digest"].removeprefix("sha1:"), None
                else:
                    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                out.append((fields["warc-record-id"], fields["warc-type"], fields.get("warc-refers-to"),
                            fields.get("warc-target-uri"), payload, size, digest))
                held += len(item)
                if held > 16 << 20:
                    yield batch_of(out)
                    out, held = [], 0
            if out:
                yield batch_of(out)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string()]
        names = [f.split()[0] for f in schema.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-total // task_bytes))
    return index.repartition(tasks, "archive", F.floor(F.col("offset") / (task_bytes // 8))).mapInArrow(run, schema)


def page_id(record_id: Column) -> Column:
    """The page id that a record name holds."""
    return F.regexp_extract(record_id, f"{RECORD_ID}(-?[0-9]+)", 1).try_cast("long")
