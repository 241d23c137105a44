"""Write pages as WARC 1.1 archives with an index, and read selected records by byte range.

Each record is a separate gzip member, which allows random access. The index is a Parquet table
that Spark commits after the archives are written. It is the source of truth for which files belong
to the archive: a failed or retried task can only leave orphan files that no index row references.
"""

from __future__ import annotations

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, sha1, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.errors import MillraceError
from millrace.folders import Folder
from millrace.llm.batches import Batches, bounded_slices, repartition_for_compute
from millrace.llm.columns import named, text_of
from millrace.operators.skew import join_keys
from millrace.session import checkpoint_dataframe

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_FORMAT, GZIP_LEVEL = 31, 4
BLANK_LINE = b"\r\n\r\n"
MAX_FILE_BYTES = 2**30
# The maximum size of a coalesced read, and the largest gap worth reading to save a request.
READ_BYTES, GAP_BYTES = 8 * 2**20, 64 * 2**10
ROWS_PER_BATCH = 512

WRITE_RESULT_SCHEMA = (
    "page_id long, url string, digest string, payload_bytes long, record_type string, "
    "revisited boolean, file string, offset long, length long"
)
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)


class Extent(NamedTuple):
    """The file and byte range of a record."""

    file: str
    offset: int
    length: int

    @property
    def end(self) -> int:
        return self.offset + self.length


@dataclass(frozen=True)
class WarcArchive:
    """A folder of WARC files under ``records`` and their index under ``index``.

    The folder must be accessible to both Spark and Arrow from every executor, for example on a
    shared mount, HDFS or an object store.
    """

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        revisit_bytes: int = 1000,
        captured_at: datetime | None = None,
        file_bytes: int = MAX_FILE_BYTES,
        id_column: str = "page_id",
        url_column: str = "url",
        content_column: str = "html",
    ) -> WarcArchive:
        """Write one record per row to this folder, which must not already contain an archive.

        The payload is the UTF-8 encoded content, or empty for null. Payloads of at least
        ``revisit_bytes`` are deduplicated: the row with the largest integer id is written as a
        response and the others as revisits of it. Rows tied on that id are also responses. Null ids
        sort first. The index stores each URL unchanged; the record stores it percent-encoded, or
        ``about:blank`` if it is null or empty. Payloads are never split across records. Other
        columns are ignored, and empty input gives an empty archive.

        Only digests are shuffled to find duplicates, unless there are too many to broadcast.
        """
        if (Folder(self.spark, self.folder) / "index").exists():
            raise MillraceError(f"{self.folder} already holds an archive")
        payload = text_of(content_column).cast("binary")
        records_df = pages.select(
            named(id_column).cast("long").alias("page_id"),
            named(url_column).cast("string").alias("url"),
            payload.alias("payload"),
            sha1(payload).alias("digest"),
            F.length(payload).cast("long").alias("payload_bytes"),
        )
        digest_groups = records_df.where(col("payload_bytes") >= revisit_bytes).groupBy(
            "digest"
        )
        original = F.max(struct("page_id", "url")).alias("original")
        digest_groups = digest_groups.agg(original, count("*").alias("copies"))
        originals = checkpoint_dataframe(
            digest_groups.where("copies > 1").drop("copies")
        )
        records_df = join_keys(records_df, originals, "left", ["page_id", "url"])

        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_partition = partial(
            _write_files,
            self._records_uri(),
            date,
            file_bytes,
            _ddl_to_arrow_schema(WRITE_RESULT_SCHEMA),
        )
        written_df = checkpoint_dataframe(
            records_df.mapInArrow(write_partition, WRITE_RESULT_SCHEMA)
        )
        extent = struct(*Extent._fields)
        payload_extents = (
            written_df.where("revisited")
            .groupBy("digest")
            .agg(F.min(extent).alias("holder"))
        )
        index_df = join_keys(written_df, payload_extents, "left", Extent._fields).drop(
            "revisited"
        )
        payload_extent = when(col("record_type") == "revisit", col("holder")).otherwise(
            extent
        )
        index_df.withColumn("holder", payload_extent).write.parquet(
            f"{self.folder}/index"
        )
        return self

    def index(self) -> DataFrame:
        """Return the index, with one row per record.

        Columns are ``page_id``, ``url``, the payload's SHA-1 ``digest`` and ``payload_bytes``,
        ``record_type``, the record's ``file``, ``offset`` and ``length``, and ``holder``, the
        extent of the record that stores the payload.
        """
        return self.spark.read.parquet(f"{self.folder}/index")

    def read(self, where: Column | str = "true") -> DataFrame:
        """Read the records whose index rows match a predicate, without scanning whole files.

        Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the id of a revisit's
        response) and the full ``payload``, including for revisits. The job fails if a payload does
        not match its indexed digest. Index rows are repartitioned by file and byte range, then
        sorted, so that neighbouring records are fetched in one request.
        """
        offset_bucket = floor(col("offset") / READ_BYTES)
        selected_df = repartition_for_compute(
            self.index().where(where), "file", offset_bucket
        )
        read_partition = partial(
            _read_records, self._records_uri(), _ddl_to_arrow_schema(RECORD_SCHEMA)
        )
        return selected_df.sortWithinPartitions("file", "offset").mapInArrow(
            read_partition, RECORD_SCHEMA
        )

    def _records_uri(self) -> str:
        """Return the Arrow-compatible URI of the ``records`` folder."""
        return (
            (Folder(self.spark, self.folder) / "records")
            .uri()
            .replace("s3a://", "s3://", 1)
        )


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _record_id(page: dict, digest: str, date: str) -> str:
    name = f"{page['page_id']} {_encode_target_uri(page['url'])} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def encode_record(page: dict, original: dict | None, date: str) -> bytes:
    """Encode a page as one gzip member: a revisit of ``original`` if given, else a response."""
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    block = (
        http_header % len(page["payload"])
        + BLANK_LINE
        + (b"" if original else page["payload"])
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["digest"], date),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    warc_header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        warc_header + BLANK_LINE + block + BLANK_LINE, GZIP_LEVEL, GZIP_FORMAT
    )


def decode_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Decompress a record and return its WARC header fields and HTTP body."""
    warc_header, _, rest = zlib.decompress(member, GZIP_FORMAT).partition(BLANK_LINE)
    fields = dict(
        line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
    )
    return fields, rest[: int(fields["Content-Length"])].partition(BLANK_LINE)[2]


def coalesce_extents(extents: Iterable[Extent]) -> list[list[Extent]]:
    """Deduplicate and sort extents, grouping nearby ones to be fetched in a single request."""
    groups: list[list[Extent]] = []
    for extent in sorted(set(extents)):
        if (
            groups
            and extent.file == groups[-1][0].file
            and extent.offset - groups[-1][-1].end <= GAP_BYTES
            and extent.end - groups[-1][0].offset <= READ_BYTES
        ):
            groups[-1].append(extent)
        else:
            groups.append([extent])
    return groups


def _chunk_rows(batches: Batches) -> Iterator[list[dict]]:
    """Yield rows in chunks of bounded total payload size."""
    for batch in batches:
        for row_slice in bounded_slices(batch["payload_bytes"].to_numpy(), READ_BYTES):
            yield batch[row_slice].to_pylist()


def _write_files(
    uri: str, date: str, file_bytes: int, schema: pa.Schema, batches: Batches
) -> Batches:
    pages = chain.from_iterable(_chunk_rows(batches))
    for first_page in pages:
        entries = _write_file(uri, date, file_bytes, chain([first_page], pages))
        for rows in batched(entries, ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), schema)


def _write_file(
    uri: str, date: str, file_bytes: int, pages: Iterator[dict]
) -> Iterator[dict]:
    """Write pages to a new file until it reaches ``file_bytes``, yielding their index rows."""
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(folder)
    file, offset = f"{uuid.uuid4().hex}.warc.gz", 0
    with fs.open_output_stream(
        f"{folder}/{file}", compression=None, buffer_size=2**20
    ) as out:
        for page in pages:
            original = page.pop("original")
            is_revisit = original is not None and original["page_id"] != page["page_id"]
            length = out.write(
                encode_record(page, original if is_revisit else None, date)
            )
            del page["payload"]
            page["record_type"] = "revisit" if is_revisit else "response"
            page["revisited"] = original is not None and not is_revisit
            yield page | Extent(file, offset, length)._asdict()
            offset += length
            if offset >= file_bytes:
                return


def _fetch_extents(
    uri: str, extents: Iterable[Extent]
) -> Iterator[tuple[Extent, bytes]]:
    fs, folder = FileSystem.from_uri(uri)
    for file, groups in groupby(
        coalesce_extents(extents), key=lambda group: group[0].file
    ):
        with fs.open_input_file(f"{folder}/{file}") as source:
            for group in groups:
                start = group[0].offset
                data = source.read_at(group[-1].end - start, start)
                yield from (
                    (extent, data[extent.offset - start : extent.end - start])
                    for extent in group
                )


def _read_records(uri: str, schema: pa.Schema, batches: Batches) -> Batches:
    for entries in _chunk_rows(batches):
        record_extents = [
            Extent(entry["file"], entry["offset"], entry["length"]) for entry in entries
        ]
        payload_extents = [Extent(**entry["holder"]) for entry in entries]
        records = {
            extent: decode_record(member)
            for extent, member in _fetch_extents(uri, record_extents + payload_extents)
        }
        rows = [
            _build_validated_row(entry, records[extent][0], records[payload_extent][1])
            for entry, extent, payload_extent in zip(
                entries, record_extents, payload_extents
            )
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _build_validated_row(entry: dict, fields: dict[str, str], payload: bytes) -> dict:
    digest = hashlib.sha1(payload).hexdigest()
    if digest != entry["digest"] or fields["WARC-Payload-Digest"] != f"sha1:{digest}":
        raise OSError(
            f"the record at {entry['offset']} of {entry['file']} is not the one indexed"
        )
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return {
        "page_id": page_id and int(page_id),
        "url": entry["url"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload": payload,
    }
