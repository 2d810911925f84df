"""Write web pages as WARC archives, and assemble captures from the records of archives.

A capture is a transaction of three records: the request, the response (or a revisit, if an earlier
page has the same payload) and metadata. Request and metadata name the response in their
WARC-Concurrent-To header; reading joins them through it to one nested row per capture.

Archives are written by Spark's text writer, whose line separator is the blank lines that end a
record, and read back whole by task, following each record's Content-Length. ``RECORDS_PER_FILE``
keeps a file small enough for that.

Defined cases: a null payload counts as empty; a payload under ``REVISIT_BYTES`` is always written in
full; a page without an id never becomes a revisit; of equal payloads the smallest id is the
response; a null URL is left out, and line ends inside a URL are dropped; rows that repeat, or only
share an id, are captures of their own; a request or metadata record without a response gives no capture; an empty
table gives an archive without records.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import new_run_path
from pitwall.llm.key_filter import flag_members, key_filter
from pitwall.llm.storage import read_table, stored

REVISIT_BYTES = 100
RECORDS_PER_FILE = 6000
BATCH_BYTES = 1 << 22
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, kind string, concurrent_to string, refers_to string, target_uri string, "
          "payload_digest string, payload binary, fields map<string,string>")


def _header(name: str, value: Column | str) -> Column:
    """One header line, or nothing for a null value."""
    value = F.lit(value) if isinstance(value, str) else value
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def _record(kind: str, block: Column, *headers: tuple[str, Column | str]) -> Column:
    return F.concat(F.lit("WARC/1.1\r\n"), _header("WARC-Type", kind), *(_header(*h) for h in headers),
                    _header("Content-Length", F.octet_length(block)), F.lit("\r\n"), block)


def _record_id(kind: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")),
                    F.lit(f":{kind}"), "version", F.lit(">"))


def _with_version(pages: DataFrame, repeated: DataFrame) -> DataFrame:
    """``pages`` with ``version``, which tells pages apart that share an id or have none; else it is empty."""
    own = F.concat(F.lit(":"), F.sha2(F.concat_ws(" ", "payload_digest", "url"), 256))
    return flag_members(pages, "page_id", repeated, "_repeated").withColumn(
        "version", F.when(F.col("_repeated") | F.col("page_id").isNull(), own).otherwise("")).drop("_repeated")


def _capture(kind: str, payload: Column) -> Column:
    """The three records of each page as an array of texts."""
    record_id = _record_id(kind)
    url = F.regexp_replace("url", r"[\r\n]", "")
    about = [("WARC-Date", F.date_format("fetched", "yyyy-MM-dd'T'HH:mm:ss'Z'")), ("WARC-Target-URI", url)]
    path = F.coalesce(F.regexp_extract(url, r"^[a-zA-Z]+://[^/?#]*([^#]*)", 1), F.lit(""))
    request = F.concat(F.lit("GET "), F.when(path == "", "/").otherwise(path), F.lit(" HTTP/1.1\r\n"),
                       _header("Host", F.regexp_extract(url, r"^[a-zA-Z]+://([^/?#]*)", 1)), F.lit("\r\n"))
    response = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _header("Content-Type", "text/html; charset=utf-8"),
                        _header("Content-Length", F.col("payload_bytes")), F.lit("\r\n"), payload)
    fields = F.concat(_header("page-id", F.col("page_id")), _header("payload-length", F.col("payload_bytes")))
    return F.array(
        _record("request", request, ("WARC-Record-ID", _record_id("request")),
                ("WARC-Concurrent-To", record_id), *about, ("Content-Type", "application/http;msgtype=request")),
        _record(kind, response, ("WARC-Record-ID", record_id), *about,
                ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
                ("WARC-Refers-To", F.col("refers_to")), ("WARC-Profile", F.lit(PROFILE if kind == "revisit" else None)),
                ("Content-Type", "application/http;msgtype=response")),
        _record("metadata", fields, ("WARC-Record-ID", _record_id("metadata")),
                ("WARC-Concurrent-To", record_id), *about, ("Content-Type", "application/warc-fields")))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> None:
    """Write gzipped WARC files below ``path``, with three records per page."""
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                         F.coalesce(F.col(payload_col), F.lit("")).alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), F.current_timestamp().alias("fetched"))
    digests = stored(pages.drop("payload"), "warc-digests")
    ids = digests.where("page_id is not null").groupBy("page_id").count().where("count > 1")
    repeated = stored(key_filter(ids, "page_id"), "warc-repeated-ids")
    pages, narrow = _with_version(pages, repeated), _with_version(digests, repeated)
    # Grouping by length as well gives the join an exchange of its own, which can split a hot digest.
    first = narrow.where((F.col("payload_bytes") >= REVISIT_BYTES) & F.col("page_id").isNotNull()).groupBy(
        "payload_digest", "payload_bytes").agg(F.min(F.struct("page_id", "version")).alias("first"), F.count("*").alias("n")
                                               ).where("n > 1").select("payload_digest", "first.*").select(
        "payload_digest", F.col("page_id").alias("first_id"), _record_id("response").alias("refers_to"))
    revisits = stored(narrow.join(first, "payload_digest").where("page_id != first_id"), "warc-revisits")

    # Payloads stay where they are read; only pages that the filter can't rule out are joined.
    marked = flag_members(pages, "page_id", key_filter(revisits, "page_id"), "maybe")
    same = ["page_id", "payload_digest"]
    full = marked.where("not maybe").unionByName(
        marked.where("maybe").join(revisits.select(same).distinct(), same, "left_anti")
    ).withColumn("refers_to", F.lit(None).cast("string"))
    records = full.select(F.explode(_capture("response", F.col("payload"))).alias("value")).unionByName(
        revisits.select(F.explode(_capture("revisit", F.lit(""))).alias("value")))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_records(archive: bytes) -> Iterator[tuple]:
    """The records of one archive file, gzipped or not, in the order of ``RECORD``."""
    file = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(archive))
                             ) if archive[:2] == b"\x1f\x8b" else io.BytesIO(archive)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        lines = []
        while (line := file.readline()) not in (b"\r\n", b""):
            lines.append(line)
        header = _fields(b"".join(lines))
        block = file.read(int(header.get("content-length", 0)))
        kind, payload, fields = header.get("warc-type"), block, None
        if header.get("content-type", "").startswith("application/http"):
            payload = block.partition(b"\r\n\r\n")[2]
        elif header.get("content-type") == "application/warc-fields":
            fields = _fields(block)
        yield (header.get("warc-record-id"), kind, header.get("warc-concurrent-to"),
               header.get("warc-refers-to"), header.get("warc-target-uri"),
               header.get("warc-payload-digest"), payload, fields)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``, one row each."""
    columns = [part.split()[0] for part in RECORD.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for record in parse_records(archive):
                    rows.append(record)
                    size += len(record[6])
                    if size > BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: record_id, target_uri, request, response, metadata.

    ``records`` is read three times.
    """
    def attached(kind: str, *columns: str) -> DataFrame:
        return records.where(F.col("kind") == kind).groupBy(F.col("concurrent_to").alias("record_id")).agg(
            F.min_by(F.struct(*columns), "record_id").alias(kind))

    responses = records.where("kind in ('response', 'revisit')").select(
        "record_id", "target_uri", F.struct("kind", "refers_to", "payload_digest", "payload").alias("response"))
    return responses.join(attached("request", "record_id", "payload"), "record_id", "left").join(
        attached("metadata", "record_id", "fields"), "record_id", "left")


def list_captures(records: DataFrame) -> DataFrame:
    """One row per capture: page_id, payload_bytes, payload_digest, record_type, refers_to, target_uri.

    Length and SHA-256 are those of the payload in the archive; a revisit has them from the response
    it refers to, or null if that is missing. ``records`` is read four times.
    """
    measured = records.where("kind = 'response'").select(
        F.col("record_id").alias("holder"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"))
    # Stored, the figures have no partitioning, so that the join can split a response with many revisits.
    figures = stored(measured.groupBy("holder").agg(
        F.first("payload_bytes").alias("payload_bytes"), F.first("payload_digest").alias("payload_digest")), "warc-figures")
    source = F.col("response.refers_to")
    return assemble_captures(records).withColumn("holder", F.coalesce(source, "record_id")).join(
        figures, "holder", "left").select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        F.col("response.kind").alias("record_type"),
        F.regexp_extract(source, r"^<urn:page:(-?\d+):", 1).try_cast("long").alias("refers_to"), "target_uri")


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``pages`` as archives, read them back and list each capture's payload and record type."""
    path = new_run_path(spark, "warc-archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return list_captures(stored(read_records(spark, path), "warc-records"))
