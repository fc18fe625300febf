"""Web archives as dictionary-compressed WARC files.

Each archive starts with a skippable Zstandard frame that holds a dictionary
built from the archive's own records.  Every record then is a frame of its
own, compressed with that dictionary, so records stay individually readable
and small pages still compress well.  A page whose payload equals an earlier
one is stored as a revisit record without a payload.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_dir

DICTIONARY_MAGIC = 0x184D2A5D  # skippable frame reserved for the dictionary
DICTIONARY_BYTES = 64 << 10
TRAINING_BYTES = 100 * DICTIONARY_BYTES
ARCHIVE_BYTES = 32 << 20
READ_BYTES = 16 << 10
REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URN = "urn:page:"

RECORDS = "page_id long, record_type string, refers_to string, payload_digest string, payload binary"


def record_bytes(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record: an HTTP response with the payload, or a revisit."""
    revisit = not pd.isna(refers_to)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if revisit else payload)
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{URN}{page_id}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"Content-Length: {len(block)}",
    ]
    if isinstance(url, str):
        head.append("WARC-Target-URI: " + "".join(url.splitlines()))
    if revisit:
        head += [f"WARC-Refers-To: <{URN}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Dictionary from the archive's records, evenly picked up to
    ``TRAINING_BYTES``; None if they are too few or too small to build one."""
    step = max(1, sum(map(len, records)) // TRAINING_BYTES)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r[:DICTIONARY_BYTES] for r in records[::step]], k=256, d=8)
    except zstandard.ZstdError:
        return None


def write_archive(path: str, records: list[bytes]) -> None:
    """Write one archive: the dictionary's frame, then a frame per record."""
    dictionary = build_dictionary(records)
    packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    system, inner = fs.FileSystem.from_uri(path)
    system.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    with system.open_output_stream(inner, compression=None) as out:
        if dictionary is not None:
            data = dictionary.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data)
        for record in records:
            out.write(packer.compress(record))


def read_frames(file, dictionary: zstandard.ZstdCompressionDict | None) -> Iterator[bytes]:
    """Decompress the frames of an open archive one by one."""
    unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)
    data = file.read(READ_BYTES)
    while data:
        frame, parts = unpacker.decompressobj(), []
        while data:
            parts.append(frame.decompress(data))
            data = frame.unused_data
            if frame.eof:
                break
            data = file.read(READ_BYTES)
        yield b"".join(parts)
        data = data or file.read(READ_BYTES)


def parse_record(record: bytes) -> tuple:
    """page_id, type, refers_to, the digest that the header states, and the
    payload (None for a revisit)."""
    lines, _, rest = record.partition(b"\r\n\r\n")
    head = dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    block = rest[: int(head["Content-Length"])]
    revisit = head["WARC-Type"] == "revisit"
    return (
        int(head["WARC-Record-ID"][len(URN) + 1 : -1]),
        head["WARC-Type"],
        head["WARC-Refers-To"][len(URN) + 1 : -1] if revisit else None,
        head["WARC-Payload-Digest"].removeprefix("sha256:"),
        None if revisit else block.partition(b"\r\n\r\n")[2],
    )


def read_archive(path: str) -> Iterator[tuple]:
    """Stream the parsed records of one archive."""
    system, inner = fs.FileSystem.from_uri(path)
    with system.open_input_file(inner) as file:
        magic, size = struct.unpack("<II", file.read(8))
        dictionary = None
        if magic == DICTIONARY_MAGIC:
            dictionary = zstandard.ZstdCompressionDict(file.read(size))
        else:
            file.seek(0)
        yield from map(parse_record, read_frames(file, dictionary))


def _writer(folder: str, date: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records, held = [], 0

        def flush():
            # A fresh name per attempt: what a lost task leaves is never listed.
            path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
            write_archive(path, records)
            return pd.DataFrame({"path": [path], "records": [len(records)]})

        for batch in batches:
            for row in batch.itertuples(index=False):
                payload = (row.html or "").encode("utf-8", "surrogatepass")
                digest = hashlib.sha256(payload).hexdigest()
                records.append(record_bytes(row.page_id, row.url, payload, digest, row.refers_to, date))
                held += len(records[-1])
                if held >= ARCHIVE_BYTES:
                    yield flush()
                    records, held = [], 0
        if records:
            yield flush()

    return write


def _reader(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in RECORDS.split(", ")]

    for batch in batches:
        for path in batch["path"]:
            rows, held = [], 0
            for record in read_archive(path):
                rows.append(record)
                held += len(record[-1] or b"")
                if held > ARCHIVE_BYTES // 4 or len(rows) >= 5000:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=names)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Archive every page (page_id, url, html) below ``folder``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the smallest page_id is stored in full and the others revisit it; shorter
    payloads are always stored.  A null html is an empty payload and a null
    url is left out.  page_id must be set; of rows that repeat an id, each is
    written.  Returns the list of archives: path and records.
    """
    spark = pages.sparkSession
    data = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha2(data, 256).alias("digest"), F.octet_length(data).alias("bytes")).where(
        F.col("bytes") >= min_bytes
    )
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(firsts, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    listing = f"{folder}/archives"
    (
        pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"))
        .join(revisits, "page_id", "left")
        # As text: pandas would round large numbers beside nulls.
        .select("page_id", "url", "html", F.col("refers_to").cast("string"))
        .mapInPandas(_writer(f"{folder}/data", date), "path string, records long")
        .write.parquet(listing)
    )
    return spark.read.parquet(listing)


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the listed archives: page_id, record_type (response or
    revisit), refers_to, payload_digest as its header states it, and payload
    (null for a revisit)."""
    count = max(1, archives.count())
    records = archives.select("path").repartition(count, "path").mapInPandas(_reader, RECORDS)
    return records.withColumn("refers_to", F.col("refers_to").cast("long"))


def archived_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the pages to archives, read them back and describe each one:
    page_id, payload_bytes, payload_digest, record_type and refers_to.  Bytes
    and digest come from the payload read back, for a revisit from the record
    it refers to."""
    spark: SparkSession = pages.sparkSession
    folder = folder or run_dir(spark, "warc")
    described = f"{folder}/records"
    read_archives(write_archives(pages, folder)).select(
        "page_id",
        "record_type",
        "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    ).write.parquet(described)
    records = spark.read.parquet(described)
    originals = records.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"),
        F.lit(True).alias("found"),
        F.col("payload_bytes").alias("original_bytes"),
        F.col("payload_digest").alias("original_digest"),
    ).dropDuplicates(["refers_to"])
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    revisits = (
        records.where("record_type = 'revisit'")
        .drop("payload_bytes", "payload_digest")
        .join(originals, "refers_to", "left")
        .withColumn("record_type", F.when(F.col("found"), F.col("record_type")).otherwise(F.raise_error(F.concat(F.lit("no record of page "), "refers_to"))))
        .withColumnsRenamed({"original_bytes": "payload_bytes", "original_digest": "payload_digest"})
    )
    return records.where("record_type = 'response'").select(columns).union(revisits.select(columns))
