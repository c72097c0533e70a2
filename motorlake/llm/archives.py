"""Write pages as WARC files and read them back, long records in segments.

A payload is framed in chunks like an HTTP response that was sent that way.  A
record longer than a segment is continued in further records.  The reader
groups continuations by the record they began in, orders them by number,
checks their total length and takes the chunks apart again.  Spark writes and
reads the files, so they may lie in any storage it knows.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
HTTP_HEAD = END.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Transfer-Encoding: chunked", "", ""])
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 1 << 22


def payload_digest(payload: str) -> Column:
    """SHA-1 of a binary column in base 32."""
    digits, letters = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    digest = F.sha1(payload)  # five hexadecimal digits are four of base 32
    quarters = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*quarters), digits, letters)


def _chunked(payload: Column, size: int) -> Column:
    chunk = lambda at: F.substring(payload, at * size + 1, F.lit(size))
    framed = lambda at: F.concat(F.hex(F.length(chunk(at)).cast("long")).cast("binary"), F.lit(END).cast("binary"), chunk(at), F.lit(END).cast("binary"))
    pieces = F.transform(F.sequence(F.lit(0), F.floor((F.length(payload) - 1) / size).cast("int")), framed)
    body = F.aggregate(pieces, F.lit("").cast("binary"), lambda done, piece: F.concat(done, piece))
    return F.concat(F.when(F.length(payload) > 0, body).otherwise(F.lit("").cast("binary")), F.lit(f"0{END}{END}").cast("binary"))


def write_archives(pages: DataFrame, path: str, least_revisit: int = 0, chunk_bytes: int = 16_384,
                   segment_bytes: int = 32_768, records_per_file: int = 2_000) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to WARC files in ``path``.

    The payload is the html in UTF-8, empty for null.  Of equal payloads of at
    least ``least_revisit`` bytes only the page with the largest page_id is stored;
    the others become revisit records that name it.  Pages that share that
    page_id are all stored, as are all if none has a page_id.  Other columns are
    ignored.  A file holds at most ``records_per_file`` records of at most
    ``segment_bytes``, so it can be read as a whole.
    """
    rows = (pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
            .withColumn("digest", payload_digest("payload")))
    repeated = (rows.where(F.length("payload") >= least_revisit).groupBy(F.col("digest").alias("_digest"))
                .agg(F.max("page_id").alias("stored"), F.max_by("url", "page_id").alias("stored_url"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").drop("n"))
    rows = rows.join(repeated, (F.col("digest") == F.col("_digest")) & (F.length("payload") >= least_revisit), "left")
    revisit = F.col("stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored"))

    head = F.lit(HTTP_HEAD).cast("binary")
    block = F.when(revisit, head).otherwise(F.concat(head, _chunked(F.col("payload"), chunk_bytes)))
    hexes = F.md5(F.concat_ws(" ", F.lit(uuid.uuid4().hex), F.monotonically_increasing_id(), F.col("part")).cast("binary"))
    name = F.regexp_replace(hexes, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")
    parts = F.transform(F.sequence(F.lit(0), F.floor((F.length("block") - 1) / segment_bytes).cast("int")),
                        lambda at: F.substring(F.col("block"), at * segment_bytes + 1, F.lit(segment_bytes)))
    rows = (rows.select("page_id", "url", "digest", F.when(revisit, F.col("stored")).alias("stored"), "stored_url", block.alias("block"))
            .withColumn("part", F.lit(0)).withColumn("origin", name)
            .select("*", F.length("block").alias("total"), F.size(parts).alias("parts"), F.posexplode(parts).alias("at", "body")))

    line = lambda key, value, when=F.lit(True): F.when(when, F.concat(F.lit(f"{key}: "), value.cast("string"), F.lit(END)))
    uri = lambda name: F.regexp_replace(name, r"[\x00-\x20\x7F]", "%20")
    first, split = F.col("at") == 0, F.col("parts") > 1
    own_name = F.when(first, F.col("origin")).otherwise(
        F.concat(F.substring("origin", 1, 37), F.lpad(F.hex(F.col("at").cast("long")), 8, "0"), F.lit(">")))
    kind = F.when(~first, "continuation").when(F.col("stored").isNotNull(), "revisit").otherwise("response")
    fields = F.concat_ws("", F.array_compact(F.array(
        F.lit(f"WARC/1.1{END}"), line("WARC-Type", kind), line("WARC-Record-ID", own_name),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", uri("url"), F.col("url").isNotNull()),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"), first),
        line("WARC-Profile", F.lit(REVISIT), first & F.col("stored").isNotNull()),
        line("WARC-Refers-To-Target-URI", uri("stored_url"), first & F.col("stored").isNotNull() & F.col("stored_url").isNotNull()),
        line("Page-ID", F.col("page_id"), F.col("page_id").isNotNull()),
        line("Stored-Page-ID", F.col("stored"), first & F.col("stored").isNotNull()),
        line("WARC-Segment-Number", F.col("at") + 1, split),
        line("WARC-Segment-Origin-ID", F.col("origin"), ~first),
        line("WARC-Segment-Total-Length", F.col("total"), split & (F.col("at") == F.col("parts") - 1)),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.length("body")), F.lit(END))))
    # Two line ends close a record, and Spark's text writer puts them after each.
    (rows.select(F.concat(fields.cast("binary"), "body").cast("string").alias("value"))
     .write.option("lineSep", END + END).option("maxRecordsPerFile", records_per_file)
     .option("compression", "gzip").text(path))


def _records(whole: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Fields (names in lower case) and block of each record of a WARC file."""
    at = 0
    while (at := whole.find(b"WARC/", at)) >= 0:
        body = whole.index(b"\r\n\r\n", at) + 4
        fields = dict(x.split(": ", 1) for x in whole[at:body - 4].decode().split(END)[1:])
        fields = {k.lower(): v for k, v in fields.items()}
        at = body + int(fields["content-length"])
        yield fields, memoryview(whole)[body:at]


def http_payload(block: memoryview | bytes) -> bytes:
    """The body of an HTTP response, its chunks joined."""
    data = bytes(block)
    at = data.index(b"\r\n\r\n") + 4
    if b"transfer-encoding: chunked" not in data[:at].lower():
        return data[at:]
    chunks = []
    while at < len(data):
        line = data.index(b"\r\n", at)
        size = int(data[at:line].split(b";")[0], 16)
        if not size:
            break
        chunks.append(data[line + 2:line + 2 + size])
        at = line + 4 + size
    return b"".join(chunks)


_FIELDS = ("page_id long, record_type string, refers_to long, payload_digest string, origin string, number int, "
           "total long, body binary")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.binary()]
    names = [x.split()[0] for x in _FIELDS.split(", ")]
    number = lambda text: None if text is None else int(text)

    def made(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    rows, size = [], 0
    for batch in batches:
        for content in batch.column("content"):
            data = content.as_py()
            for fields, block in _records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                get, part = fields.get, fields.get("warc-segment-number")
                kind = fields["warc-type"]
                # A record in one piece is unpacked here; segments wait for the others.
                body = bytes(block) if part else http_payload(block) if kind == "response" else None
                origin = (get("warc-segment-origin-id") or fields["warc-record-id"]) if part else None
                rows.append((number(get("page-id")), kind, number(get("stored-page-id")),
                             get("warc-payload-digest", "").removeprefix("sha1:") or None, origin, number(part),
                             number(get("warc-segment-total-length")), body))
                size += len(block)
                if size > _BATCH_BYTES:
                    yield made(rows)
                    rows, size = [], 0
    if rows:
        yield made(rows)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        whole = [http_payload(b.as_py()) if b.is_valid else None for b in batch.column("body")]
        yield batch.set_column(batch.schema.get_field_index("body"), "body", pa.array(whole, pa.binary()))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row for each response and revisit record: ``page_id``, ``record_type``, ``refers_to``, ``payload_digest``, ``payload``.

    Segments are put together by the record they began in.  If one is missing
    or their total length is not what the last one says, ``payload`` is null, as
    it is for revisits.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(_read, _FIELDS)
    whole = records.where("number is null")
    part = F.struct("number", "total", "body")
    first = lambda name: F.max(F.when(F.col("number") == 1, F.col(name))).alias(name)
    joined = F.aggregate("parts", F.lit("").cast("binary"), lambda done, x: F.concat(done, x["body"]))
    complete = (F.element_at("parts", -1)["number"] == F.size("parts")) & (F.element_at("parts", -1)["total"] == F.length(joined))
    names = ["page_id", "record_type", "refers_to", "payload_digest"]
    segmented = (records.where("number is not null").groupBy("origin")
                 .agg(*map(first, names), F.sort_array(F.collect_list(part)).alias("parts"))
                 .select(*names, F.when(complete, joined).alias("body")))
    segmented = segmented.mapInArrow(_unpack, segmented.schema)
    return whole.select(*names, "body").unionByName(segmented).withColumnRenamed("body", "payload")
