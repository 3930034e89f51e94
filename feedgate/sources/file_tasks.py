"""Executor-side file operations: list, probe, decompress, write, copy and move.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, cannot read only the
first bytes of a file, and fail the whole job on one corrupt archive. These ``mapInArrow`` functions cover
those cases. The module is pickled by value and imports nothing from the package, so executors need only pyarrow.

A *location* is a fully qualified Hadoop path, such as ``s3a://bucket/a b.csv``.
"""

from __future__ import annotations

import codecs
import errno
import gzip
import io
import itertools
import posixpath
import re
import sys
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GZIP_MAGIC = b"\x1f\x8b"
CHUNK_SIZE = 1 << 16
BUFFER_BYTES = 1 << 16
BATCH_CHARACTERS = 1 << 22
ENTRIES_PER_BATCH = 10_000
GZIP_ERRORS = (gzip.BadGzipFile, zlib.error, EOFError)

# Maps pyarrow's S3 options to the equivalent Hadoop S3A settings.
S3_SETTINGS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "role_arn": "assumed.role.arn",
    "region": "endpoint.region",
    "endpoint_override": "endpoint",
}
# S3A settings with no pyarrow equivalent, and the package prefixes of the standard credential providers.
S3_CONNECTOR_ONLY = (
    "custom.signers",
    "delegation.token.binding",
    "encryption.algorithm",
    "proxy.host",
    "security.credential.provider.path",
    "server-side-encryption-algorithm",
)
S3_PROVIDER_PACKAGES = ("com.amazonaws.", "org.apache.hadoop.", "software.amazon.")
# Other schemes that pyarrow can open from a URI alone, mapped to their Hadoop config namespace.
OTHER_SCHEMES = {"abfs": "azure", "abfss": "azure", "gs": "gs"}
# Matches the endpoint and authentication settings of other connectors, which tasks must not ignore.
ACCESS_SETTING = re.compile(r"account|auth|credential|endpoint|\.url|secret|token")

ENTRY_SCHEMA = pa.schema([("file_path", pa.string()), ("is_folder", pa.bool_())])
PROBE_SCHEMA = pa.schema(
    [
        ("size", pa.int64()),
        ("modified_micros", pa.int64()),
        ("stored_gzip", pa.bool_()),
        ("header_line", pa.string()),
        ("header_no", pa.int64()),
        ("header_offset", pa.int64()),
        ("has_rows", pa.bool_()),
        ("crlf", pa.bool_()),
        ("read_error", pa.string()),
    ]
)
BLOCK_SCHEMA = pa.schema(
    {
        "file_no": "int64",
        "location": "string",
        "first_line_no": "int64",
        "text": "string",
        "damage": "string",
    }
)

Batches = Iterable[pa.RecordBatch]


class ConnectorRequiredError(ValueError):
    """Raised when a store can only be accessed through the session's Hadoop connector."""


@dataclass(frozen=True)
class Store:
    """Maps locations at or under ``prefix`` to the percent-encoded ``uri``, which is opened with ``options``."""

    prefix: str
    uri: str
    options: dict = field(default_factory=dict, repr=False)

    @classmethod
    def configured(
        cls, prefix: str, uri: str, get_settings: Callable[[str], dict[str, str]]
    ) -> Store:
        """Build a store from the Hadoop configuration.

        ``get_settings`` returns the Hadoop settings under a key prefix, with that prefix stripped.
        """
        parts = urlsplit(uri)
        if parts.scheme == "hdfs":
            return cls(
                prefix,
                uri,
                {
                    "extra_conf": {
                        f"dfs.{k}": v for k, v in get_settings("dfs.").items()
                    }
                },
            )
        if parts.scheme == "file":
            return cls(prefix, uri)
        if namespace := OTHER_SCHEMES.get(parts.scheme):
            if unsupported := sorted(
                filter(ACCESS_SETTING.search, get_settings(f"fs.{namespace}."))
            ):
                raise ConnectorRequiredError(
                    f"Tasks cannot open {prefix} with the session's setting fs.{namespace}.{unsupported[0]}"
                )
            return cls(prefix, uri)
        if parts.scheme not in ("s3", "s3a", "s3n"):
            raise ConnectorRequiredError(
                f"Tasks cannot open {prefix}: they know no {parts.scheme} stores"
            )
        settings = get_settings("fs.s3a.") | get_settings(
            f"fs.s3a.bucket.{parts.netloc}."
        )
        providers = (
            settings.get("aws.credentials.provider", "").replace(",", " ").split()
        )
        unsupported = [name for name in S3_CONNECTOR_ONLY if settings.get(name)]
        unsupported += [
            "aws.credentials.provider"
            for name in providers
            if not name.startswith(S3_PROVIDER_PACKAGES)
        ]
        if unsupported:
            raise ConnectorRequiredError(
                f"Tasks cannot open {prefix} with the session's setting fs.s3a.{unsupported[0]}"
            )
        options = {
            option: settings[name]
            for option, name in S3_SETTINGS.items()
            if settings.get(name)
        }
        if "Anonymous" in settings.get("aws.credentials.provider", ""):
            options["anonymous"] = True
        if "endpoint_override" in options:
            options["force_virtual_addressing"] = (
                settings.get("path.style.access") != "true"
            )
        return cls(
            prefix,
            uri,
            {
                "scheme": (
                    "http"
                    if settings.get("connection.ssl.enabled") == "false"
                    else "https"
                ),
                **options,
            },
        )

    def connect(self) -> tuple[fs.FileSystem, str]:
        parts = urlsplit(self.uri)
        if parts.scheme in ("s3", "s3a", "s3n"):
            return fs.S3FileSystem(**self.options), parts.netloc + unquote(parts.path)
        if parts.scheme == "hdfs":
            return fs.HadoopFileSystem(
                f"hdfs://{parts.netloc}", 0, **self.options
            ), unquote(parts.path)
        return fs.FileSystem.from_uri(self.uri)


class FileAccess:
    """File operations across a set of stores. Each task opens its own connections."""

    def __init__(self, stores: Sequence[Store]):
        self.stores = sorted(stores, key=lambda store: -len(store.prefix))
        self.connections: dict[str, tuple[fs.FileSystem, str]] = {}

    def expand(self, root: str, recursive: bool, batches: Batches) -> Batches:
        """Replace each folder under ``root`` with its children, or with all files under it if ``recursive``."""
        entries = (
            child
            for batch in batches
            for entry in batch.to_pylist()
            for child in (
                self._entries(root, entry["file_path"], recursive)
                if entry["is_folder"]
                else [entry]
            )
        )
        while entry_batch := list(itertools.islice(entries, ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(entry_batch, ENTRY_SCHEMA)

    def probe(self, by_content: bool, batches: Batches) -> Batches:
        """Read the start of each file and append the ``PROBE_SCHEMA`` columns, which are all null for a missing file.

        Gzip is detected from the magic bytes if ``by_content`` is set, and from the file extension otherwise.
        """
        for batch in batches:
            results = [
                self._probe(location, by_content)
                for location in batch["location"].to_pylist()
            ]
            metadata = pa.RecordBatch.from_pylist(results, PROBE_SCHEMA)
            yield pa.RecordBatch.from_arrays(
                batch.columns + metadata.columns,
                batch.schema.names + metadata.schema.names,
            )

    def unpack(self, batches: Batches) -> Batches:
        """Read each file in full, decompressing if needed, and yield batches of ``BLOCK_SCHEMA`` rows.

        Files with ``keep_text`` set produce one row per chunk. A corrupt file produces a row with the error in
        ``damage``, which invalidates its earlier chunks, and reading continues with the next file.
        """
        rows, char_count = [], 0
        for row in (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in self._unpack(**file)
        ):
            rows.append(row)
            char_count += len(row.get("text", ""))
            if char_count >= BATCH_CHARACTERS or len(rows) >= ENTRIES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, BLOCK_SCHEMA)
                rows, char_count = [], 0
        yield pa.RecordBatch.from_pylist(rows, BLOCK_SCHEMA)

    def fetch(self, batches: Batches) -> Batches:
        """Yield ``location``, ``first_line_no`` and ``text`` for each chunk of complete, LF-separated lines."""
        return _to_block_batches(batches, self._chunks)

    def salvage(self, batches: Batches) -> Batches:
        """Like ``fetch``, but recover the complete lines from a corrupt archive."""
        return _to_block_batches(batches, self._chunks_before_damage)

    def write(self, root: str, staging_dir: str, batches: Batches) -> Batches:
        """Write files from ``file_path``, ``gzip`` and ``text`` rows, which must be grouped by file and in order.

        Each file is moved from ``staging_dir`` only once complete, so failed or duplicate task attempts are safe.
        """
        rows = (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(batch.num_rows)
        )
        for (path, compress), chunks in itertools.groupby(
            rows, lambda row: (row["file_path"], row["gzip"])
        ):
            if "\0" in path or not {"", ".", ".."}.isdisjoint(path.split("/")):
                raise ValueError(f"Not a path below the root: {path}")
            filesystem, target_path = self.resolve(f"{root}/{path}")
            temp_path = self.resolve(f"{staging_dir}/{uuid.uuid4().hex}")[1]
            filesystem.create_dir(posixpath.dirname(target_path))
            with filesystem.open_output_stream(
                temp_path, compression="gzip" if compress else None
            ) as stream:
                for chunk in chunks:
                    stream.write(chunk["text"].encode())
            filesystem.move(temp_path, target_path)
        yield from ()

    def move(self, source: str, target: str, batches: Batches) -> Batches:
        """Move each ``file_path`` from ``source`` to ``target``, skipping files moved by an earlier attempt."""
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            (filesystem, source_path), (_, target_path) = self.resolve(
                f"{source}/{path}"
            ), self.resolve(f"{target}/{path}")
            if filesystem.get_file_info(source_path).is_file:
                filesystem.move(source_path, target_path)
        yield from ()

    def copy(self, source: str, target: str, batches: Batches) -> Batches:
        """Copy each ``file_path`` missing from ``target``, using a temporary name until the copy is complete."""
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            (filesystem, source_path), (_, target_path) = self.resolve(
                f"{source}/{path}"
            ), self.resolve(f"{target}/{path}")
            if not filesystem.get_file_info(target_path).is_file:
                temp_path = self.resolve(f"{target}/_{uuid.uuid4().hex}")[1]
                filesystem.copy_file(source_path, temp_path)
                filesystem.move(temp_path, target_path)
        yield from ()

    def resolve(self, location: str) -> tuple[fs.FileSystem, str]:
        for store in self.stores:
            if f"{location}/".startswith(f"{store.prefix}/"):
                if store.prefix not in self.connections:
                    self.connections[store.prefix] = store.connect()
                filesystem, base = self.connections[store.prefix]
                return filesystem, base.rstrip("/") + location.removeprefix(
                    store.prefix
                )
        raise FileNotFoundError(errno.ENOENT, f"{location} lies in no mounted store")

    def status(self, location: str) -> dict:
        """Return the file's size and modification time, or an empty dict if it is missing or inaccessible.

        Transient storage errors propagate so that Spark retries the task instead of rejecting a valid file.
        """
        try:
            filesystem, path = self.resolve(location)
            info = filesystem.get_file_info(path)
        except OSError as error:
            if error.errno not in (
                errno.ENOENT,
                errno.ENAMETOOLONG,
                errno.EACCES,
                errno.ELOOP,
            ):
                raise
            return {}
        return (
            {"size": info.size, "modified_micros": (info.mtime_ns or 0) // 1000}
            if info.is_file
            else {}
        )

    def open(self, location: str) -> io.BufferedReader:
        filesystem, path = self.resolve(location)
        return io.BufferedReader(
            filesystem.open_input_stream(path, compression=None), BUFFER_BYTES
        )

    def _entries(self, root: str, folder: str, recursive: bool) -> Iterator[dict]:
        """List a folder, excluding the ``.crc`` sidecar files that Hadoop's local file system writes and hides."""
        filesystem, base = self.resolve(root)
        infos = filesystem.get_file_info(
            fs.FileSelector(f"{base}/{folder}", recursive=recursive)
        )
        checksum_paths = {
            "{}/.{}.crc".format(*posixpath.split(info.path)) for info in infos
        }
        for info in infos:
            is_folder = info.type == fs.FileType.Directory
            if not (recursive and is_folder) and info.path not in checksum_paths:
                yield {
                    "file_path": info.path.removeprefix(f"{base}/"),
                    "is_folder": is_folder,
                }

    def _probe(self, location: str | None, by_content: bool) -> dict:
        metadata = self.status(location) if location else {}
        if not metadata.get("size"):
            return metadata
        try:
            with self.open(location) as stream:
                metadata["stored_gzip"] = stream.peek(2).startswith(GZIP_MAGIC)
                as_gzip = (
                    metadata["stored_gzip"] if by_content else location.endswith(".gz")
                )
                if as_gzip or not metadata["stored_gzip"]:
                    metadata |= _peek_header(_open_text(stream, as_gzip))
        except (*GZIP_ERRORS, PermissionError) as error:
            metadata["read_error"] = str(error)
        return metadata

    def _unpack(self, file_no: int, location: str, keep_text: bool) -> Iterator[dict]:
        try:
            for line_no, text in _number_chunks(self._chunks(location)):
                if keep_text:
                    yield {
                        "file_no": file_no,
                        "location": location,
                        "first_line_no": line_no,
                        "text": text,
                    }
        except GZIP_ERRORS as error:
            yield {"file_no": file_no, "damage": str(error)}

    def _chunks(self, location: str) -> Iterator[str]:
        with self.open(location) as stream:
            reader = _open_text(stream, stream.peek(2).startswith(GZIP_MAGIC))
            while chunk := reader.read(CHUNK_SIZE) + reader.readline():
                yield chunk.removesuffix("\n")

    def _chunks_before_damage(self, location: str) -> Iterator[str]:
        """Yield chunks of complete lines up to the first gzip error.

        A carriage return at the truncation point is treated as an incomplete CRLF, so its line is dropped.
        """
        decoder = io.IncrementalNewlineDecoder(
            codecs.getincrementaldecoder("utf-8-sig")("replace"), translate=True
        )
        partial_line = ""
        with self.open(location) as stream, suppress(*GZIP_ERRORS):
            archive = gzip.GzipFile(fileobj=stream)
            while data := archive.read1(CHUNK_SIZE):
                complete_lines, newline, partial_line = (
                    partial_line + decoder.decode(data)
                ).rpartition("\n")
                if newline:
                    yield complete_lines


class PrefetchedFiles(FileAccess):
    """Serves files from a batch whose ``status`` and ``content`` Spark has already read, without opening a store."""

    def __init__(self, batch: pa.RecordBatch):
        super().__init__([])
        self.batch = batch
        self.rows = {
            location: index
            for index, location in enumerate(batch["location"].to_pylist())
        }

    @classmethod
    def run(
        cls, task_fn: Callable[[FileAccess, Batches], Batches], batches: Batches
    ) -> Batches:
        for batch in batches:
            yield from task_fn(cls(batch), [batch.drop_columns(["status", "content"])])

    def status(self, location: str) -> dict:
        return self.batch["status"][self.rows[location]].as_py()

    def open(self, location: str) -> io.BufferedReader:
        return io.BufferedReader(
            pa.BufferReader(self.batch["content"][self.rows[location]].as_buffer()),
            BUFFER_BYTES,
        )


def _open_text(stream: io.BufferedReader, as_gzip: bool) -> io.TextIOWrapper:
    return io.TextIOWrapper(
        gzip.GzipFile(fileobj=stream) if as_gzip else stream,
        "utf-8-sig",
        errors="replace",
    )


def _peek_header(text: io.TextIOWrapper) -> dict:
    """Return the header, its line number, an upper bound on its byte offset, and the ``has_rows`` and ``crlf`` flags."""
    header_no, offset, header_line = _next_nonblank_line(text)
    crlf = text.newlines == "\r\n"
    has_rows = _next_nonblank_line(text)[2] != ""
    position = {"header_no": header_no, "header_offset": len(codecs.BOM_UTF8) + offset}
    return {"header_line": header_line, **position, "has_rows": has_rows, "crlf": crlf}


def _next_nonblank_line(text: io.TextIOWrapper) -> tuple[int, int, str]:
    """Return the next non-blank line's number, maximum byte offset and text, or ``(0, 0, "")`` at EOF."""
    offset = 0
    for line_no, line in enumerate(iter(text.readline, ""), start=1):
        if line.strip(" \n"):
            return line_no, offset, line.removesuffix("\n")
        offset += len(line) + 1
    return 0, 0, ""


def _number_chunks(chunks: Iterator[str]) -> Iterator[tuple[int, str]]:
    line_no = 1
    for text in chunks:
        yield line_no, text
        line_no += text.count("\n") + 1


def _to_block_batches(
    batches: Batches, read_chunks: Callable[[str], Iterator[str]]
) -> Batches:
    for location in (
        location for batch in batches for location in batch["location"].to_pylist()
    ):
        for line_no, text in _number_chunks(read_chunks(location)):
            yield pa.record_batch(
                {"location": [location], "first_line_no": [line_no], "text": [text]}
            )
