"""Landed flat-feed files: decompression, NUL removal and text decoding.

Input is a binary file listing (one row per file: ``file_id``, ``path``,
``content`` ...), as ``spark.read.format("binaryFile")`` gives it. Each step is
per file and needs no shuffle:

* Unpacking runs in Python (``mapInArrow``), because Spark has no built-in
  decompression of binary columns. Contents are read once and handled file by file.
* NUL removal and UTF-8 validation / ISO-8859-1 fallback are JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Codec by file extension (compared case-insensitively).
CODEC_BY_EXTENSION = ((".gz", "gzip"), (".bz2", "bzip2"), (".zip", "zip"))

_UNPACKED_SCHEMA = "file_id bigint, codec string, member string, length bigint, content binary"


def with_codec(files: DataFrame) -> DataFrame:
    """(file_id, codec, content) of every feed file."""
    codec = F.lit("none")
    for extension, name in CODEC_BY_EXTENSION:
        codec = F.when(F.lower("path").endswith(extension), F.lit(name)).otherwise(codec)
    return files.select("file_id", codec.alias("codec"), "content")


def unpack(files: DataFrame) -> DataFrame:
    """(file_id, codec, member, length, content) of files that ``with_codec`` has marked.

    Of a zip archive, ``member`` is the CSV file with the largest uncompressed size (the first
    on a tie). A file that cannot be unpacked keeps its row with NULL content, so later steps
    treat it as unreadable without stopping the other files.
    """
    # Defined here so that it is shipped to Python workers by value.
    import bz2
    import gzip
    import io
    import zipfile
    import zlib

    import pyarrow as pa

    def largest_csv(blob):
        with zipfile.ZipFile(io.BytesIO(blob)) as archive:
            members = [m for m in archive.infolist() if m.filename.lower().endswith(".csv")]
            if not members:
                return None, None
            best = max(members, key=lambda m: m.file_size)
            return best.filename, archive.read(best)

    def content_of(codec, blob):
        if codec == "none":
            return None, blob
        try:
            if codec == "zip":
                return largest_csv(blob or b"")
            return None, (gzip if codec == "gzip" else bz2).decompress(blob or b"")
        except (OSError, EOFError, ValueError, RuntimeError, zlib.error, zipfile.BadZipFile):
            return None, None

    def unpack_batches(batches):
        for batch in batches:
            for file_id, codec, blob in zip(*batch.columns):
                member, content = content_of(codec.as_py(), blob.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file_id.as_py()], pa.int64()), pa.array([codec.as_py()], pa.string()),
                     pa.array([member], pa.string()),
                     pa.array([None if content is None else len(content)], pa.int64()),
                     pa.array([content], pa.binary())],
                    names=["file_id", "codec", "member", "length", "content"])

    return files.mapInArrow(unpack_batches, _UNPACKED_SCHEMA)


def compressed_scan(files: DataFrame) -> DataFrame:
    """Non-zip feed files, decompressed by extension (gzip, bzip2, or unchanged)."""
    return unpack(with_codec(files).where(F.col("codec") != "zip")).drop("member")


def zip_scan(files: DataFrame) -> DataFrame:
    """The largest CSV member of each zip archive that has one."""
    return unpack(with_codec(files).where(F.col("codec") == "zip")).where(
        F.col("content").isNotNull()).drop("codec")


def unpacked_contents(files: DataFrame) -> DataFrame:
    """(file_id, content) of every readable feed file after decompression."""
    return unpack(with_codec(files)).where(F.col("content").isNotNull()).select("file_id", "content")


def scrub_nul(content: Column) -> Column:
    """The bytes with every 0x00 removed (each byte maps to one ISO-8859-1 character)."""
    return F.encode(F.regexp_replace(F.decode(content, "ISO-8859-1"), r"\x00", ""), "ISO-8859-1")


def nul_scrub(files: DataFrame) -> DataFrame:
    """Decompressed feed bytes with every NUL byte removed, and how many were removed."""
    raw = unpacked_contents(files)
    scrubbed = raw.select("file_id", "content", scrub_nul(F.col("content")).alias("clean"))
    return scrubbed.select(
        "file_id", (F.length("content") - F.length("clean")).cast("bigint").alias("nul_count"),
        F.col("clean").alias("content"))


def decode_text(content: Column) -> tuple[Column, Column]:
    """(encoding, text): UTF-8 when the whole byte string is valid UTF-8, else ISO-8859-1."""
    as_utf8 = content.cast("string")
    valid = F.is_valid_utf8(as_utf8)
    encoding = F.when(valid, F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1"))
    text = F.when(valid, as_utf8).otherwise(F.decode(content, "ISO-8859-1"))
    return encoding, text


def encoding_fallback_scan(files: DataFrame) -> DataFrame:
    """Scrubbed feed files decoded per file: UTF-8 if valid, else ISO-8859-1."""
    encoding, text = decode_text(F.col("content"))
    return nul_scrub(files).select("file_id", encoding.alias("encoding"), text.alias("text"))
