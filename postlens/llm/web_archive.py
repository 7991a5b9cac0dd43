"""Web captures written as WARC 1.1 archives, and archives read back as one nested row per capture.

A capture is three records: the request, the response (or a revisit, which names
an earlier response with the same payload) and metadata.  The others name the
response they belong to as concurrent.

All records of an archive begin with the same random id, which no payload can
foresee.  So archives are written and read as text that is split at those words:
files can be cut anywhere, and no task needs a whole one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.tables import written
from postlens.session import run_dir
from postlens.sources.tables import read_table

VERSION = "WARC/1.1\r\n"
INFO_FIELD = "WARC-Warcinfo-ID: "
BREAK = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DETAILS = "id string, url string, refers_to string"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base 32."""
    def letters(hexadecimal: Column) -> Column:  # 40 bits are 10 hexadecimal digits and 8 letters
        return F.translate(F.lpad(F.conv(hexadecimal, 16, 32), 8, "0"), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                           "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")

    sha1 = F.sha1(payload.cast("binary"))
    return F.concat(*(letters(F.substring(sha1, 10 * i + 1, 10)) for i in range(4)))


def _record(info: str, kind: str, fields: dict[str, Column | str], content: Column) -> Column:
    """A whole record but for the two line breaks that end it."""
    fields = {"WARC-Type": kind, **fields, "Content-Length": F.octet_length(content).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))
             for name, value in fields.items()]
    return F.concat(F.lit(f"{VERSION}{INFO_FIELD}{info}\r\n"), *lines, F.lit("\r\n"), content)


def write_archive(captures: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  captured_at: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write a capture for each row to new WARC files in the folder ``path``.

    A null payload is an empty one.  Of rows with equal payloads of at least
    ``least_bytes``, the one with the smallest id becomes the response, and the
    others revisit it.  A null id
    comes after all others.  Rows that repeat an id are captures like any
    others, and all are responses where one is.
    """
    info = f"<urn:uuid:{uuid.uuid4()}>"
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumns(
        {"digest": payload_digest(F.col("payload")), "bytes": F.octet_length("payload")})
    # only payloads that occur again take part in the join, so it is small or, where not, split by AQE
    repeated = written(rows.groupBy("digest", "bytes").agg(F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "url")).alias("first"),
                                                            F.count(F.lit(1)).alias("n"))
                       .where((F.col("n") > 1) & (F.col("bytes") >= least_bytes)).drop("n"), "web-archive")
    rows = rows.join(repeated, ["digest", "bytes"], "left").withColumn(
        "revisits", F.col("first").isNotNull() & ~F.col("first.id").eqNullSafe(F.col("id")))

    def record_id(part: str, id_: Column, url: Column) -> Column:
        name = F.md5(F.to_json(F.struct(F.lit(part), id_, url, F.col("digest"))).cast("binary"))
        return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))

    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")  # the exact address is in the metadata
    address = {"WARC-Target-URI": F.when(url == "", "urn:unknown").otherwise(url), "WARC-Date": captured_at}
    response = record_id("response", F.col("id"), F.col("url"))
    digest = F.concat(F.lit("sha1:"), F.col("digest"))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit(BREAK))
    http = {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": digest, "WARC-Record-ID": response}
    details = F.to_json(F.struct(F.col("id").cast("string").alias("id"), F.col("url").alias("url"),
                                 F.when(F.col("revisits"), F.col("first.id").cast("string")).alias("refers_to")))
    belongs = lambda part: {"WARC-Record-ID": record_id(part, F.col("id"), F.col("url")), "WARC-Concurrent-To": response}
    target = F.concat(F.lit("GET "), address["WARC-Target-URI"], F.lit(" HTTP/1.1" + BREAK))
    records = F.array(
        _record(info, "request", {**address, **belongs("request"), "Content-Type": "application/http; msgtype=request"}, target),
        F.when(F.col("revisits"), _record(info, "revisit", {
            **address, **http, "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record_id("response", F.col("first.id"), F.col("first.url"))}, head))
        .otherwise(_record(info, "response", {**address, **http}, F.concat(head, F.col("payload")))),
        _record(info, "metadata", {**address, **belongs("metadata"), "Content-Type": "application/json"}, details))
    rows.select(F.explode(records).alias("value")).write.option("lineSep", BREAK).text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(type, record_id, concurrent_to, digest, content) for each record of an archive that ``write_archive`` wrote."""
    first = spark.read.option("lineSep", "\r\n").text(path).where(F.col("value").startswith(INFO_FIELD)).first()
    if first is None:
        return spark.createDataFrame([], "type string, record_id string, concurrent_to string, digest string, content binary")
    pieces = spark.read.option("lineSep", f"{VERSION}{first.value}\r\n").text(path).where("value != ''")
    head = F.substring_index("value", BREAK, 1)
    field = lambda name: F.nullif(F.regexp_extract(head, rf"(?:^|\n){name}: ([^\r]*)", 1), F.lit(""))
    content = F.substring(F.col("value").cast("binary"), F.octet_length(head) + len(BREAK) + 1, field("Content-Length").cast("int"))
    return pieces.select(
        field("WARC-Type").alias("type"), field("WARC-Record-ID").alias("record_id"), field("WARC-Concurrent-To").alias("concurrent_to"),
        F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("digest"), content.alias("content"))


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture of an archive: its request, response and metadata, joined by the ids they name as concurrent.

    ``response`` has the payload, null for a revisit, and the size and digest
    of the full payload in either case.  ``metadata`` has the capture's id and
    address and, for a revisit, the id of the capture with the payload.
    """
    records = read_records(spark, path)
    text = F.col("content").cast("string")
    http = F.substring_index(text, BREAK, 1)
    payload = F.when(F.col("type") == "response", F.substring(F.col("content"), F.octet_length(http) + len(BREAK) + 1, F.octet_length("content")))
    declared = F.regexp_extract(http, r"\nContent-Length: (\d+)", 1)
    responses = records.where("type IN ('response', 'revisit')").select(
        "record_id", "type", payload.cast("string").alias("payload"),
        F.coalesce(F.octet_length(payload), declared.cast("int")).cast("long").alias("payload_bytes"),
        F.coalesce(payload_digest(payload), "digest").alias("payload_digest"))

    def belonging(kind: str, value: Column) -> DataFrame:  # repeated rows wrote the same record more than once
        return records.where(F.col("type") == kind).select(
            F.col("concurrent_to").alias("record_id"), value.alias(kind)).dropDuplicates(["record_id"])

    return (responses.join(belonging("request", F.struct(F.substring_index(text, "\r\n", 1).alias("line"))), "record_id")
            .join(belonging("metadata", F.from_json(text, DETAILS)), "record_id")
            .select("record_id", "request", F.struct("type", "payload", "payload_bytes", "payload_digest").alias("response"), "metadata"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to an archive and read back: the size and digest of its payload, and which page holds an equal one."""
    path = run_dir(spark, "web-archive")
    write_archive(read_table(spark, folder, "pages"), path)
    return read_captures(spark, path).select(
        F.col("metadata.id").cast("long").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), F.col("metadata.refers_to").cast("long").alias("refers_to"))
