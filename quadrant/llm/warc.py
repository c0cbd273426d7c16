"""Web archives: writing captures as WARC records and assembling them again.

Writing.  A capture is a request, a response (or revisit) and a metadata record,
tied by WARC-Concurrent-To.  Records are text that Spark's own writer stores with
the format's record separator, so archives lie on any file system Spark knows and
lost tasks are run again.  Of captures with the same large payload, the one with
the largest key is stored in full and the others revisit it.

Reading.  Archives are parsed record by record by Content-Length, so payloads may
hold anything, even record headers.  Records then meet by their concurrent-to
identifier in one nested row per capture.

A null payload counts as empty.  A null key is stored without one; repeated rows
are separate captures; an empty table gives no archives and no rows; other columns
are ignored.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.llm.components import stored

END = "\r\n"
FILE_RECORDS = 6000
LEAST_REVISITED = 1000  # bytes; smaller payloads are always stored in full
SLICES = 1024
RECORD = ("file string, record_id string, concurrent_to string, type string, target_uri string, date string, "
          "refers_to_uri string, payload_bytes long, payload_sha1 string, header_sha1 string, fields map<string,string>, payload binary")


def _originals(pages: DataFrame) -> DataFrame:
    """Each row with ``original``: the largest key among rows with its payload, null for the original itself.

    Keys are gathered per digest and slice first, so one payload's rows never meet in one task.
    """
    large = pages.where(F.octet_length("payload") >= LEAST_REVISITED)
    groups = (large.groupBy("sha1", F.pmod(F.xxhash64("page_id"), F.lit(SLICES)).alias("slice"))
              .agg(F.max(F.struct("page_id", "url")).alias("top"), F.count("page_id").alias("n"))
              .groupBy("sha1").agg(F.max("top").alias("top"), F.sum("n").alias("n")).where("n > 1"))
    # only payloads seen more than once are looked up; AQE splits a busy one
    return (pages.join(groups, "sha1", "left")
            .withColumn("revisit", (F.octet_length("payload") >= LEAST_REVISITED)
                        & F.coalesce(F.col("page_id") < F.col("top.page_id"), F.lit(False))))


def _record(kind: str, identifier: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    lines = [F.lit(f"WARC/1.1{END}WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind,
             F.lit(f"{END}WARC-Record-ID: <urn:uuid:"), identifier, F.lit(">")]
    for name, value in headers:
        # a header whose value is null is left out
        lines.append(F.coalesce(F.concat(F.lit(f"{END}{name}: "), value), F.lit("")))
    return F.concat(*lines, F.lit(f"{END}Content-Length: "), F.octet_length(block).cast("string"), F.lit(END * 2), block)


def write_archives(pages: DataFrame, path: str, *, key: str = "page_id", url: str = "url", payload: str = "html",
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Store three records for each row below ``path``; ``date`` is the capture time to note."""
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.regexp_replace(url, r"[\r\n]", "").alias("url"),
                        body.alias("payload"), F.sha1(body.cast("binary")).alias("sha1"))
    rows = _originals(rows).withColumns({name: F.uuid() for name in ("capture", "request", "metadata")})
    about = [("WARC-Target-URI", F.col("url")), ("WARC-Date", F.lit(date))]
    with_capture = [*about, ("WARC-Concurrent-To", F.concat(F.lit("<urn:uuid:"), F.col("capture"), F.lit(">")))]
    status = F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END * 2}")
    original = F.when(F.col("revisit"), F.col("top"))
    answer = _record(
        F.when(F.col("revisit"), "revisit").otherwise("response"), F.col("capture"),
        [*about, ("Content-Type", F.lit("application/http; msgtype=response")),
         ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
         ("WARC-Profile", F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
         ("WARC-Refers-To-Target-URI", original["url"]), ("WARC-Refers-To-Date", F.when(F.col("revisit"), date))],
        F.concat(status, F.when(F.col("revisit"), "").otherwise(F.col("payload"))))
    request = _record("request", F.col("request"), [*with_capture, ("Content-Type", F.lit("application/http; msgtype=request"))],
                      F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{END * 2}")))
    fields = [("page-id", F.col("page_id")), ("payload-length", F.octet_length("payload")), ("refers-to-page", original["page_id"])]
    metadata = _record("metadata", F.col("metadata"), [*with_capture, ("Content-Type", F.lit("application/warc-fields"))],
                       F.concat(*[F.coalesce(F.concat(F.lit(f"{n}: "), v.cast("string"), F.lit(END)), F.lit("")) for n, v in fields]))
    (rows.select(F.explode(F.array(request, answer, metadata)))
     .write.option("lineSep", END * 2).option("maxRecordsPerFile", FILE_RECORDS).option("compression", "gzip").text(path))


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers in lower case, block) of each record of one archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a record header: {line[:80]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def _unpacked(content: pa.Buffer) -> io.BufferedIOBase:
    """A stream of an archive that may be compressed."""
    stream = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16) if content[:2] == b"\x1f\x8b" else stream


def _fields(block: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").splitlines() if ":" in line)
    return {name.strip(): value.strip() for name, _, value in pairs}


def _parser(with_payload: bool, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                for h, block in parse_records(_unpacked(content.as_buffer())):
                    kind, payload = h["warc-type"], None
                    if kind == "response":
                        payload = block.partition(b"\r\n\r\n")[2]
                    rows.append({
                        "file": name, "record_id": h["warc-record-id"], "concurrent_to": h.get("warc-concurrent-to"),
                        "type": kind, "target_uri": h.get("warc-target-uri"), "date": h.get("warc-date"),
                        "refers_to_uri": h.get("warc-refers-to-target-uri"),
                        "payload_bytes": None if payload is None else len(payload),
                        "payload_sha1": None if payload is None else hashlib.sha1(payload).hexdigest(),
                        "header_sha1": h.get("warc-payload-digest", ":").partition(":")[2] or None,
                        "fields": list(_fields(block).items()) if kind == "metadata" else None,
                        "payload": payload if with_payload else None})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
    return run


def read_records(spark: SparkSession, path: str, *, with_payload: bool = True) -> DataFrame:
    """A row per record of the archives below ``path``; digest and size come from the stored payload."""
    text, number = pa.string(), pa.int64()
    kinds = [text] * 7 + [number, text, text, pa.map_(text, text), pa.binary()]
    schema = pa.schema(list(zip((c.split()[0] for c in RECORD.split(", ")), kinds)))
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    return files.mapInArrow(_parser(with_payload, schema), RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """A row per capture: its response or revisit, with the request and metadata records tied to it."""
    def tied(kind: str) -> DataFrame:
        return records.where(F.col("type") == kind).select(
            F.col("concurrent_to").alias("record_id"), F.struct("record_id", "target_uri", "date", "fields").alias(kind))

    answers = records.where(F.col("type").isin("response", "revisit")).select(
        "record_id", F.struct("type", "target_uri", "date", "refers_to_uri", "payload_bytes", "payload_sha1",
                              "header_sha1", "payload").alias("answer"))
    return answers.join(tied("request"), "record_id", "left").join(tied("metadata"), "record_id", "left")


def captures(spark: SparkSession, path: str, *, with_payload: bool = False) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type, refers_to and the nested capture."""
    records = read_records(spark, path, with_payload=with_payload)
    if not with_payload:
        # narrow records are parsed once for all three kinds
        records = stored(records, "records")
    rows = assemble(records)
    field = F.col("metadata.fields")
    return rows.select(
        field["page-id"].cast("long").alias("page_id"),
        F.coalesce("answer.payload_bytes", field["payload-length"].cast("long")).alias("payload_bytes"),
        F.coalesce("answer.payload_sha1", "answer.header_sha1").alias("payload_digest"),
        F.col("answer.type").alias("record_type"), field["refers-to-page"].cast("long").alias("refers_to"),
        F.struct("record_id", "request", "answer", "metadata").alias("capture"))
