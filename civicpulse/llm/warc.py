"""Web archives (WARC 1.1): writing pages, and reading captures back as nested rows.

A capture is written as a request, a response or revisit, and a metadata record, which name each other
by concurrent-to identifiers. Reading joins them again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 10_000
_CRLF = "\r\n"
_FIELDS = {
    "record_id": "WARC-Record-ID", "concurrent_to": "WARC-Concurrent-To", "refers_to": "WARC-Refers-To", "uri": "WARC-Target-URI",
    "date": "WARC-Date", "digest": "WARC-Payload-Digest",
}


def _record_id(kind: str, key: Column) -> Column:
    digits = F.md5(F.concat_ws("/", F.lit(kind), key.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(kind: Column | str, fields: dict[str, Column], block: Column) -> Column:
    """One record as text, without the two line ends after its block; null fields are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws(_CRLF, *lines), F.lit(_CRLF * 2), block)


def write_pages(pages: DataFrame, path: str, date: str, revisit_from: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a capture of every page to gzipped archives under `path`.

    Of pages with equal payloads of at least `revisit_from` bytes, the one with the largest id is written
    as response and the others as revisits of it. A null payload counts as empty. Ids have to be unique:
    they name the records. White space and control characters in an address are percent-encoded.
    """
    text = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    pages = pages.select(F.col(id_col).cast("long").alias("page"), F.coalesce(F.col(url_col).cast("string"), F.lit("")).alias("url"), text.alias("html"))
    hashed = pages.select("page", F.sha1(F.col("html").cast("binary")).alias("digest"), F.octet_length("html").alias("size"))
    latest = hashed.where(F.col("size") >= revisit_from).groupBy("digest").agg(F.max("page").alias("latest"), F.count("*").alias("n")).where("n > 1")
    known = hashed.join(latest, "digest").where("page < latest").select("page", "latest")
    rows = pages.join(known, "page", "left")

    response, revisit = _record_id("response", F.col("page")), F.col("latest").isNotNull()
    uri = F.regexp_replace(F.col("url"), r"[\x00-\x20\x7f]", "%20")
    common = {"WARC-Record-ID": response, "WARC-Date": F.lit(date), "WARC-Target-URI": uri}
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "), F.octet_length("html").cast("string"), F.lit(_CRLF * 2))
    main = _record(
        F.when(revisit, "revisit").otherwise("response"),
        common
        | {
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32(F.sha1(F.col("html").cast("binary")))),
            "WARC-Profile": F.when(revisit, PROFILE),
            "WARC-Refers-To": F.when(revisit, _record_id("response", F.col("latest"))),
            "Content-Type": F.lit("application/http; msgtype=response"),
        },
        F.concat(http, F.when(revisit, "").otherwise(F.col("html"))),
    )
    linked = common | {"WARC-Concurrent-To": response}
    request = _record(
        "request", linked | {"WARC-Record-ID": _record_id("request", F.col("page")), "Content-Type": F.lit("application/http; msgtype=request")},
        F.concat(F.lit("GET "), uri, F.lit(f" HTTP/1.1{_CRLF * 2}")),
    )
    about = F.concat(F.lit("page: "), F.col("page").cast("string"), F.coalesce(F.concat(F.lit(f"{_CRLF}first-page: "), F.col("latest").cast("string")), F.lit("")), F.lit(_CRLF))
    metadata = _record("metadata", linked | {"WARC-Record-ID": _record_id("metadata", F.col("page")), "Content-Type": F.lit("application/warc-fields")}, about)
    # a record ends with two line ends, which the text writer puts after each row
    records = rows.select(F.explode(F.array(request, main, metadata)).alias("record"))
    records.write.option("lineSep", _CRLF * 2).option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path)


def _base32(digest: Column) -> Column:
    """Upper-case base32 of a hexadecimal SHA-1: four letters for every five hexadecimal digits."""
    bits = F.array(*[F.conv(F.substring(digest, i, 5), 16, 10).cast("int") for i in range(1, 41, 5)])
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    letters = F.transform(bits, lambda x: F.concat(*[F.substring(F.lit(alphabet), F.shiftright(x, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)]))
    return F.array_join(letters, "")


def records_in(data: bytes):
    """(headers, block) of every record of an archive, gzipped or not."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        body = data.index(b"\r\n\r\n", at) + 4
        headers = {}
        for line in data[at:body].decode("utf-8", "replace").split("\r\n")[1:]:
            name, colon, value = line.partition(":")
            if colon:
                headers[name.strip().lower()] = value.strip()
        end = body + int(headers["content-length"])
        yield headers, data[body:end]
        at = end


_RECORD = pa.schema([(n, pa.string()) for n in ("kind", *_FIELDS)] + [("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _parse(keep_payload: bool):
    def parse(batches):
        for batch in batches:
            for data in batch.column("content"):
                rows = []
                for headers, block in records_in(data.as_buffer().to_pybytes()):
                    kind = headers.get("warc-type", "")
                    row = {"kind": kind} | {n: headers.get(name.lower()) for n, name in _FIELDS.items()}
                    payload = block
                    if "application/http" in headers.get("content-type", ""):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        stated = [x.split(b":")[1] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
                        row["payload_bytes"] = int(stated[0]) if kind == "revisit" and stated else len(payload)
                    if kind == "response":
                        row["digest"] = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    row["payload"] = payload if keep_payload or kind == "metadata" else None
                    rows.append(row)
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)

    return parse


def read_captures(spark: SparkSession, path: str, *, keep_payload: bool = True) -> DataFrame:
    """One row per capture under `path`: capture (the response's id), response, request and metadata.

    Each is a nested record (null where the archives have none): kind, record_id, concurrent_to,
    refers_to, uri, date, digest, payload_bytes and payload. A response's digest and length are taken from
    the payload read; a revisit's are those stated for the full payload.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    kinds = ", ".join(f"{n} string" for n in ("kind", *_FIELDS))
    records = files.mapInArrow(_parse(keep_payload), f"{kinds}, payload_bytes long, payload binary")
    whole = F.struct(*records.columns)
    main = F.col("kind").isin("response", "revisit")
    return records.groupBy(F.when(main, F.col("record_id")).otherwise(F.coalesce("concurrent_to", "record_id")).alias("capture")).agg(
        F.max_by(F.when(main, whole), F.when(main, F.col("record_id"))).alias("response"),
        *[F.max_by(F.when(F.col("kind") == k, whole), F.when(F.col("kind") == k, F.col("record_id"))).alias(k) for k in ("request", "metadata")],
    )


def page_captures(captures: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of captures of pages."""
    fields = F.col("metadata.payload").cast("string")
    number = lambda name: F.regexp_extract(fields, rf"(?m)^{name}: (-?\d+)", 1)
    return captures.select(
        number("page").cast("long").alias("page_id"),
        "response.payload_bytes",
        F.regexp_replace("response.digest", "^sha1:", "").alias("payload_digest"),
        F.col("response.kind").alias("record_type"),
        F.when(F.col("response.kind") == "revisit", number("first-page").cast("long")).alias("refers_to"),
    )
