"""Token ids in Arrow stream files with equal-length sequences.

A file holds the ids of consecutive documents back to back, cut into sequences of equal
length. Each Arrow batch has a fixed-size list of ids and one of masks (true: a real id,
false: padding after the last document), so a memory-mapped file gives any sequence
without copying. Beside each file lies an index of its documents, and a Parquet manifest
lists the files, so a file left by a task that was lost and run again is never read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipway.llm.word_pieces import WordPieces, shared

#: Sequences per Arrow batch.
BATCH_ROWS = 256


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


class SequenceWriter:
    """Packs ids into equal-length sequences and writes them as an Arrow stream."""

    def __init__(self, path: str, length: int, id_type: pa.DataType):
        self.length, self.id_type = length, id_type
        self.schema = pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length))])
        store, where = _opened(path)
        self.file = store.open_output_stream(where)
        self.stream = pa.ipc.new_stream(self.file, self.schema)
        self.held: list[np.ndarray] = []
        self.n_held = self.written = 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.n_held += len(ids)
        batch = BATCH_ROWS * self.length
        if self.n_held >= batch:
            self._flush(self.n_held // batch * batch)

    def _flush(self, n: int) -> None:
        flat = np.concatenate(self.held) if self.held else np.zeros(0, self.id_type.to_pandas_dtype())
        now, rest = flat[:n], flat[n:]
        rows = -(-len(now) // self.length)
        padded = np.zeros(rows * self.length, flat.dtype)
        padded[: len(now)] = now
        real = np.arange(len(padded)) < len(now)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, real)]
        self.stream.write_table(pa.Table.from_arrays(lists, schema=self.schema), max_chunksize=BATCH_ROWS)
        self.held, self.n_held = [rest], len(rest)

    def close(self) -> None:
        self._flush(self.n_held)
        self.stream.close()
        self.file.close()


class TokenFile:
    """Random access to the sequences and documents of one file; a local file is memory-mapped, not copied."""

    def __init__(self, path: str):
        store, where = _opened(path)
        source = pa.memory_map(where) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(where)
        self.batches = list(pa.ipc.open_stream(source))
        self.documents = pa.ipc.open_stream(store.open_input_stream(f"{where}.docs")).read_all()

    def _sequence(self, column: int, i: int) -> pa.Array:
        return self.batches[i // BATCH_ROWS].column(column)[i % BATCH_ROWS].values

    def sequence(self, i: int) -> np.ndarray:
        """The ids of the i-th sequence, padding included."""
        return self._sequence(0, i).to_numpy()

    def mask(self, i: int) -> np.ndarray:
        """Which ids of the i-th sequence are real."""
        return self._sequence(1, i).to_numpy(zero_copy_only=False)

    def spans(self, start: int, stop: int) -> Iterator[np.ndarray]:
        """The ids from ``start`` to ``stop``, counted over the whole file, in the pieces that lie together."""
        per_batch = BATCH_ROWS * (self.batches[0].schema.field(0).type.list_size if self.batches else 1)
        while start < stop:
            batch, at = divmod(start, per_batch)
            n = min(stop - start, per_batch - at)
            yield self.batches[batch].column(0).flatten().to_numpy()[at : at + n]
            start += n


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, length: int = 1024, files: int | None = None) -> None:
    """Encode every whole text, append ``end_id`` to each document and write all ids under ``folder`` by ascending ``doc_id``.

    Null texts are empty. A null ``doc_id`` sorts first; rows that share an id lie side by
    side, shorter ids first. ``files`` defaults to one for each partition read. Other
    columns are not read.
    """
    rows = docs.select("doc_id", "text")
    files = files or max(1, rows.rdd.getNumPartitions())
    id_sql = docs.schema["doc_id"].dataType.simpleString()
    # The ids that part the files come from the id column alone, so no text is read for them.
    bounds = rows.select("doc_id").approxQuantile("doc_id", [i / files for i in range(1, files)], 0.1 / files) if files > 1 else []
    bounds = sorted(set(bounds))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared(WordPieces, tokenizer_path, True)
        narrow = np.uint16 if pieces.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        for batch in batches:
            ids = [np.append(x, end_id).astype(narrow).tobytes() for x in pieces.encode(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array([narrow().itemsize] * len(ids), pa.int32())], ["doc_id", "ids", "width"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, starts, index, n_tokens, shard = None, [], [], 0, 0
        name = f"{folder.rstrip('/')}/tokens-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            for ids, width, shard in zip(batch.column("ids"), batch.column("width").to_pylist(), batch.column("shard").to_pylist()):
                kind = pa.uint16() if width == 2 else pa.uint32()
                if writer is None:
                    writer = SequenceWriter(name, length, kind)
                tokens = np.frombuffer(ids.as_buffer(), kind.to_pandas_dtype())
                writer.add(tokens)
                starts.append((n_tokens, len(tokens)))
                n_tokens += len(tokens)
            index.append(batch.column("doc_id"))
        if writer is None:
            return
        writer.close()
        store, where = _opened(f"{name}.docs")
        places = np.array(starts, np.int64)
        table = pa.table({"doc_id": pa.chunked_array(index), "start": places[:, 0], "n_tokens": places[:, 1]})
        with store.open_output_stream(where) as file, pa.ipc.new_stream(file, table.schema) as stream:
            stream.write_table(table)
        yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "path": [name], "n_tokens": [n_tokens], "n_docs": [len(starts)]})

    store, where = _opened(folder)
    store.create_dir(where, recursive=True)
    shard = F.size(F.filter(F.lit(bounds).cast("array<double>"), lambda b: b < F.col("doc_id"))) if bounds else F.lit(0)
    (
        rows.mapInArrow(encode, f"doc_id {id_sql}, ids binary, width int")
        .withColumn("shard", F.coalesce(shard, F.lit(0)).cast("int"))
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("doc_id", F.length("ids"), "ids")
        .mapInArrow(write, "shard int, path string, n_tokens long, n_docs long")
        .write.parquet(f"{folder.rstrip('/')}/manifest")
    )


def read_token_files(spark: SparkSession, folder: str, id_type: str = "bigint") -> DataFrame:
    """Per document, from the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The checksum covers the document's ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                file = TokenFile(path)
                for docs in file.documents.to_batches(max_chunksize=10_000):
                    sums = []
                    for start, n in zip(docs.column("start").to_pylist(), docs.column("n_tokens").to_pylist()):
                        crc = 0
                        for span in file.spans(start, start + n):
                            crc = zlib.crc32(span.astype("<u4"), crc)
                        sums.append(crc)
                    starts = docs.column("start").to_numpy() + before
                    yield pa.RecordBatch.from_arrays([docs.column("doc_id"), pa.array(starts), docs.column("n_tokens"), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    manifest = spark.read.parquet(f"{folder.rstrip('/')}/manifest")
    # One row per file, so the running total over all of them is small.
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    listed = manifest.withColumn("before", before).withColumn("place", F.row_number().over(Window.orderBy("shard")) - 1)
    return listed.repartitionById(max(1, manifest.count()), "place").mapInArrow(run, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
