"""Store token ids as flat binary shards, with Elias-Fano encoded document boundaries.

Each shard has two files: ``<name>.bin`` holds the concatenated token ids of its documents as
little-endian integers, and ``<name>.idx`` holds a header, the boundaries and the document ids. The
Parquet table ``manifest`` lists the shards in order. Every task attempt uses unique file names and
Spark commits the manifest last, so orphaned files from a lost executor are never read.
"""

import io
import struct
import uuid
from bisect import bisect_left
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import scratch_scope
from tillhouse.llm.batches import (
    BATCH_BYTES,
    Batches,
    to_binary_array,
    sizes_to_offsets,
    rebatch_by_size,
)
from tillhouse.llm.cluster import (
    map_batches,
    checkpoint_to_shared_dir,
    resolve_filesystem,
)
from tillhouse.llm.corpus import DOC_KEY, select_keyed_texts
from tillhouse.llm.elias_fano import EliasFano
from tillhouse.llm.tokenization import broadcast_tokenizer, encoder_for
from tillhouse.operators.ordering import rank_with_running_total
from tillhouse.sources.folders import Folder

# Magic number, bytes per token id, count of null document ids (stored first), minimum document id.
_HEADER = struct.Struct("<4sBIq")
_MAGIC = b"TEF1"
_MANIFEST_SCHEMA = "shard long, name string, documents long, start long, tokens long"
_DOCUMENTS_PER_SHARD = 2**20
_DOCUMENTS_PER_READ = 4096


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 2**28,
) -> None:
    """Write each document's token ids, then ``end_id``, to a new folder in ``doc_id`` order.

    A shard is closed soon after it reaches ``shard_tokens``. A null or empty text is written as
    just ``end_id``. Null document ids sort first, and rows with duplicate ids are all written,
    ordered by text hash. Other columns are ignored. An empty corpus produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path).qualified()
    if folder.has("manifest"):
        raise FileExistsError(f"{path} already holds token files")
    folder.create()
    sorted_docs = (
        select_keyed_texts(docs)
        .repartitionByRange(*DOC_KEY)
        .sortWithinPartitions(*DOC_KEY)
        .drop("text_hash")
    )
    write_fn = partial(
        _write_partition,
        folder=folder.path,
        tokenizer=broadcast_tokenizer(spark, tokenizer_file),
        end_id=end_id,
        shard_tokens=shard_tokens,
    )
    shard_metadata = map_batches(
        sorted_docs, write_fn, "place long, name string, documents long, tokens long"
    )
    with scratch_scope():
        shards = rank_with_running_total(
            checkpoint_to_shared_dir(shard_metadata),
            ["place"],
            "tokens",
            "shard",
            "end",
        )
        start = (F.col("end") - F.col("tokens")).alias("start")
        manifest = shards.select("shard", "name", "documents", start, "tokens")
        manifest.write.parquet((folder / "manifest").path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset and little-endian uint32 ``ids``."""
    folder = Folder(spark, path).qualified()
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet((folder / "manifest").path)
    num_partitions = max(
        1, min(manifest.count(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    shards = manifest.repartitionById(
        num_partitions, (F.col("shard") % num_partitions).cast("int")
    )
    read_fn = partial(_read_shards, folder=folder.path)
    return map_batches(
        shards.select("name", "start"), read_fn, "doc_id long, start long, ids binary"
    )


class TokenShard:
    """Random-access reader for one shard, opened by its URI without the file extension."""

    def __init__(self, uri: str) -> None:
        self._files, self._path = resolve_filesystem(uri)
        with self._files.open_input_stream(f"{self._path}.idx") as file:
            index = io.BytesIO(file.read())
        magic, width, self._unnamed, self._lowest = _HEADER.unpack(
            index.read(_HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError(f"{uri}.idx is not a token index")
        self._dtype = np.dtype(f"<u{width}")
        self.boundaries = EliasFano.read(index)
        self._doc_ids = EliasFano.read(index)

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def __getitem__(self, place: int) -> np.ndarray:
        return self.ids(*self.boundaries.values(place, place + 2).tolist())

    def place_of(self, doc_id: int) -> int:
        """Return the position of the first document with this id."""
        position = bisect_left(self._doc_ids, doc_id - self._lowest)
        if (
            position == len(self._doc_ids)
            or self._doc_ids[position] != doc_id - self._lowest
        ):
            raise KeyError(doc_id)
        return self._unnamed + position

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the document ids at positions ``start:stop``."""
        relative_ids = self._doc_ids.values(
            max(start - self._unnamed, 0), max(stop - self._unnamed, 0)
        )
        null_ids = pa.nulls(stop - start - len(relative_ids), pa.int64())
        return pa.concat_arrays(
            [null_ids, pa.array(relative_ids.view(np.int64) + self._lowest)]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at offsets ``start:stop``."""
        width = self._dtype.itemsize
        with self._files.open_input_file(f"{self._path}.bin") as file:
            return np.frombuffer(
                file.read_at((stop - start) * width, start * width), self._dtype
            )


def _write_partition(
    batches: Batches, folder: str, tokenizer: Broadcast, end_id: int, shard_tokens: int
) -> Batches:
    fs, path = resolve_filesystem(folder)
    partition_id = TaskContext.get().partitionId()
    remaining = rebatch_by_size(batches, "text", min(BATCH_BYTES, shard_tokens))
    for shard_idx, first_batch in zip(count(), remaining):
        encoder = encoder_for(tokenizer.value)
        dtype = np.dtype("<u2" if max(encoder.highest_id, end_id) < 2**16 else "<u4")
        name = f"tokens-{partition_id:06}-{shard_idx:04}-{uuid.uuid4().hex[:12]}"
        doc_ids = []
        sizes = []
        num_docs = 0
        num_tokens = 0
        with fs.open_output_stream(f"{path}/{name}.bin") as file:
            for batch in chain([first_batch], remaining):
                token_ids, offsets = encoder.encode(batch["text"], end_id)
                file.write(token_ids.astype(dtype))
                doc_ids.append(batch["doc_id"])
                sizes.append(np.diff(offsets))
                num_docs, num_tokens = num_docs + len(batch), num_tokens + len(
                    token_ids
                )
                if num_tokens >= shard_tokens or num_docs >= _DOCUMENTS_PER_SHARD:
                    break
        with fs.open_output_stream(f"{path}/{name}.idx") as file:
            file.write(
                _encode_shard_index(
                    pa.concat_arrays(doc_ids), np.concatenate(sizes), dtype
                )
            )
        sort_key = partition_id << 33 | shard_idx
        yield pa.record_batch(
            {
                "place": [sort_key],
                "name": [name],
                "documents": [num_docs],
                "tokens": [num_tokens],
            }
        )


def _encode_shard_index(doc_ids: pa.Array, sizes: np.ndarray, dtype: np.dtype) -> bytes:
    non_null_ids = doc_ids.drop_null().to_numpy()
    min_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    return (
        _HEADER.pack(_MAGIC, dtype.itemsize, doc_ids.null_count, min_id)
        + bytes(EliasFano.encode(sizes_to_offsets(sizes)))
        + bytes(EliasFano.encode((non_null_ids - min_id).view(np.uint64)))
    )


def _read_shards(batches: Batches, folder: str) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = TokenShard(f"{folder}/{entry['name']}")
        position = 0
        while position < len(shard):
            stop = min(position + _DOCUMENTS_PER_READ, len(shard))
            offsets = shard.boundaries.values(position, stop + 1).astype(np.int64)
            offsets = offsets[: np.searchsorted(offsets, offsets[0] + BATCH_BYTES) + 1]
            token_ids = shard.ids(int(offsets[0]), int(offsets[-1])).astype("<u4")
            start = position
            position = position + len(offsets) - 1
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids(start, position),
                    "start": entry["start"] + offsets[:-1],
                    "ids": to_binary_array(token_ids, offsets - offsets[0]),
                }
            )
