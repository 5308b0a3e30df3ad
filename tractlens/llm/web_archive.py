"""Write pages to WARC archives, read them back, and index all captures.

Pages with the payload of an earlier page become revisit records that refer
to it.  Every archive read back gives a run of captures sorted by URL key and
time; the runs are merged into one ordered capture history.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm.batches import in_slices, utf8
from tractlens.llm.skew import join_skewed
from tractlens.session import shared_folder
from tractlens.sources.stages import broadcast_if_small

#: Shorter payloads are always stored, as a reference would take more room.
MIN_SHARED_BYTES = 100
#: An archive is closed when it has this many compressed bytes.
ARCHIVE_BYTES = 256 << 20
#: Captures merged by one task.
MERGED_ROWS = 200_000
UNDATED = "1970-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES = ("url_key string, captured_at string, page_id long, archive string, url string, payload_bytes long, "
            "payload_digest string, record_type string, refers_to long")


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the right, then path and query."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:  # for example an unclosed bracket in the host
        return url
    return f"{host}){parts.path}?{parts.query}" if parts.query else f"{host}){parts.path}"


def record(page_id: int | None, url: str | None, date: str, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has the HTTP header of the page but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": "sha256:" + hashlib.sha256(payload).hexdigest(),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else REVISIT,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (len(payload) if refers_to is None else 0),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    body = http.encode() + (payload if refers_to is None else b"")
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and body of every record of an uncompressed stream."""
    def header() -> dict[str, str]:
        found = {}
        while (line := stream.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(": ")
            found[name] = value
        return found

    while stream.readline():  # the version line
        head = header()
        yield head, stream.read(int(head["Content-Length"]))
        stream.read(4)


def page_number(uri: str) -> int | None:
    digits = uri.removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def capture(archive: str, head: dict[str, str], body: bytes) -> tuple:
    """The index entry of a record; digests of stored payloads are verified."""
    http, _, payload = body.partition(b"\r\n\r\n")
    digest, kind = head["WARC-Payload-Digest"].removeprefix("sha256:"), head["WARC-Type"]
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"{archive}: payload of {head['WARC-Record-ID']} does not match its digest")
    url = head.get("WARC-Target-URI")
    return (url_key(url or ""), head["WARC-Date"], page_number(head["WARC-Record-ID"]), archive, url,
            int(re.search(rb"Content-Length: (\d+)", http)[1]), digest, kind,
            page_number(head["WARC-Refers-To"]) if kind == "revisit" else None)


def repeated_payloads(pages: DataFrame) -> DataFrame:
    """``page_id, refers_to``: pages whose payload an earlier page has."""
    digests = pages.where(F.octet_length("html") >= MIN_SHARED_BYTES).select(
        "page_id", F.sha2("html", 256).alias("digest"))
    shared = (digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
              .where("n > 1"))
    return (join_skewed(digests, shared, "digest", "n").where("page_id > refers_to")
            .select("page_id", "digest", "refers_to").distinct())


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(page_id, url, html[, captured_at])`` and return ``archive`` names.

    Null payloads are empty; pages without a capture time get ``UNDATED``.
    The folder may be in any store that pyarrow reaches.  A task that is run
    again writes new files, and only the names returned count.
    """
    dated = F.col("captured_at") if "captured_at" in pages.columns else F.lit(None)
    pages = pages.select("page_id", "url", "html", F.coalesce(dated.cast("string"), F.lit(UNDATED)).alias("date"))
    repeats = broadcast_if_small(repeated_payloads(pages))
    pages = (pages.withColumn("digest", F.sha2("html", 256)).join(repeats, ["page_id", "digest"], "left")
             .select("page_id", "url", "html", "date", "refers_to"))

    def run(batches):
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        out, names = None, []
        for batch in in_slices(batches, "html"):
            columns = [batch.column(c).to_pylist() for c in ("page_id", "url", "date")]
            for row in zip(*columns, utf8(batch.column("html")), batch.column("refers_to").to_pylist()):
                if out is None or out.tell() > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{path}/{names[-1]}", compression=None)
                member = zlib.compressobj(3, wbits=31)
                out.write(member.compress(record(*row)) + member.flush())
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["archive"])

    return pages.mapInArrow(run, "archive string").checkpoint()


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """A run of captures for each archive, sorted by URL key, time and page."""
    names = [field.split()[0] for field in CAPTURES.split(", ")]

    def run(batches):
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression="gzip") as stream:
                    found = [capture(name, *each) for each in read_records(_Lines(stream))]
                found.sort(key=merge_key)
                columns = list(zip(*found)) or [()] * len(names)
                yield pa.RecordBatch.from_pydict(dict(zip(names, columns)), SCHEMA)

    # a given number of partitions is not merged again, so archives are read side by side
    return archives.repartitionByRange(max(1, archives.count()), "archive").mapInArrow(run, CAPTURES)


SCHEMA = pa.schema([(name, pa.int64() if kind == "long" else pa.string())
                    for name, kind in (field.split() for field in CAPTURES.split(", "))])


class _Lines:
    """``read`` and ``readline`` over a stream that only reads blocks."""

    def __init__(self, stream, block: int = 1 << 20):
        self.stream, self.block, self.held, self.at = stream, block, b"", 0

    def _more(self, size: int) -> bool:
        new = self.stream.read(max(size, self.block))
        self.held, self.at = self.held[self.at:] + new, 0
        return bool(new)

    def readline(self) -> bytes:
        while (end := self.held.find(b"\n", self.at) + 1) == 0:
            if not self._more(0):
                end = len(self.held)
                break
        return self._take(end)

    def read(self, size: int) -> bytes:
        while len(self.held) - self.at < size and self._more(size):
            pass
        return self._take(min(self.at + size, len(self.held)))

    def _take(self, end: int) -> bytes:
        start, self.at = self.at, end
        return self.held[start:end]


def merge_key(row: tuple) -> tuple:
    """URL key, time, page (none first), archive."""
    return row[0], row[1], -1 if row[2] is None else row[2], row[3]


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers.

    Every inner node keeps the run that lost there, so that replacing the
    winner takes one comparison for each level.
    """
    k = len(runs)
    done = (1,)
    heads = [next(run, None) for run in runs]
    keys = [(0, merge_key(head)) if head else done for head in heads]
    losers = [0] * k

    def settle(node: int) -> int:
        """Play all matches below ``node``; leaves are numbered from ``k``."""
        if node >= k:
            return node - k
        a, b = settle(2 * node), settle(2 * node + 1)
        winner, losers[node] = (a, b) if keys[a] <= keys[b] else (b, a)
        return winner

    winner = settle(1) if k > 1 else 0
    while k and keys[winner] != done:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        keys[winner] = (0, merge_key(heads[winner])) if heads[winner] else done
        node = (winner + k) // 2
        while node:
            if keys[losers[node]] < keys[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2


def merge_captures(captures: DataFrame) -> DataFrame:
    """All captures in order of URL key and time.

    Tasks get ranges of keys, of about ``MERGED_ROWS`` captures each, and
    merge the parts of the sorted runs that fall into their range.  Rows may
    change places on their way there, so each run is put in order first.
    """
    shared_folder(captures.sparkSession)
    captures = captures.checkpoint()
    parts = 1 + captures.count() // MERGED_ROWS

    def run(batches):
        runs: dict[str, list[pa.RecordBatch]] = {}
        for batch in batches:
            for name in batch.column("archive").unique().to_pylist():
                mine = pc.equal(batch.column("archive"), name)
                runs.setdefault(name, []).append(batch.filter(mine))
        rows = [(tuple(row.values()) for part in parts for row in part.to_pylist()) for parts in runs.values()]
        merged = merge_runs(rows)
        while block := list(islice(merged, 10_000)):
            yield pa.RecordBatch.from_pydict(dict(zip(SCHEMA.names, zip(*block))), SCHEMA)

    order = ["url_key", "captured_at", "page_id"]
    return (captures.repartitionByRange(parts, *order).sortWithinPartitions("archive", *order)
            .mapInArrow(run, CAPTURES))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return the capture index."""
    folder = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    archives = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return merge_captures(read_archives(archives, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
        "url_key", "captured_at", "archive")
