"""Token shards: a corpus as binary files of token ids, one to four bytes an id.

Ids are replaced by their frequency rank over the whole corpus, so the most used
ones are the smallest numbers, and ranks are stored in as few whole bytes as
they need. The byte counts of four ranks share one control byte. Control bytes
lie apart from the data, so a reader finds every rank of a shard with one table
lookup and one running sum, without a loop over ids.

A shard file holds, little-endian: the magic bytes, the numbers of documents,
control bytes and data bytes (8 bytes each), the doc_ids and the number of ids of
each document (8 bytes each), the control bytes and the data bytes. `vocabulary.bin`
beside the shards lists the ids in order of rank (4 bytes each).
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.files import complete_file, open_input
from ledgerlens.llm.token_ids import binary_column, joined_values, token_ids
from ledgerlens.sources.storage import new_work_dir
from ledgerlens.sources.tables import table_path

MAGIC = b"RANKIDS1"
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
# Ids a shard should hold; a task keeps about 20 bytes for each.
SHARD_IDS = 8_000_000

# Byte counts of the four ranks that a control byte describes.
_LENGTHS = np.array([[(c >> (2 * k) & 3) + 1 for k in range(4)] for c in range(256)], dtype=np.uint8)


def pack_ranks(ranks: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Control and data bytes of documents' ranks, ranks[bounds[d]:bounds[d + 1]] being those of document d.

    Every document begins with a control byte of its own. Also returns where the
    documents' control bytes and data bytes begin.
    """
    sizes = np.diff(bounds)
    control_bounds = np.concatenate([[0], np.cumsum((sizes + 3) // 4)])
    extra = (ranks > 0xFF).astype(np.uint8)
    wide = np.flatnonzero(ranks > 0xFFFF)
    extra[wide] = 2 + (ranks[wide] > 0xFFFFFF)
    codes = np.zeros((control_bounds[-1], 4), dtype=np.uint8)
    codes.reshape(-1)[np.arange(len(ranks)) + np.repeat(control_bounds[:-1] * 4 - bounds[:-1], sizes)] = extra
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    at = np.concatenate([[0], np.cumsum(extra + np.int64(1))])
    data = np.empty(at[-1], np.uint8)
    data[at[:-1]] = ranks & 0xFF
    for k in (1, 2, 3):
        more = np.flatnonzero(extra >= k)
        data[at[more] + k] = ranks[more] >> (8 * k) & 0xFF
    return control, data, control_bounds, at[bounds]


def unpack_ranks(control: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranks that pack_ranks was given, for documents of these sizes."""
    padded = (sizes + 3) // 4 * 4
    real = np.arange(sizes.sum()) + np.repeat(np.cumsum(padded) - padded - np.cumsum(sizes) + sizes, sizes)
    lengths = _LENGTHS[control].reshape(-1)[real]
    at = np.cumsum(lengths, dtype=np.int64) - lengths
    out = data[at].astype(np.uint32)
    for k in (1, 2, 3):
        more = np.flatnonzero(lengths > k)
        out[more] |= data[at[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def id_counts(ids: DataFrame) -> DataFrame:
    """How often each token id occurs: id, n. Each task sends one row per id it met."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            seen = np.bincount(joined_values(batch.column(0), "<u4")[0], minlength=len(total))
            seen[: len(total)] += total
            total = seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_shards(ids: DataFrame, folder: str, shard_ids: int = SHARD_IDS) -> DataFrame:
    """Write `ids` (doc_id, ids) in ascending doc_id order; one row per shard file.

    `ids` is read three times and should be a written table. Only a count per
    vocabulary entry and a doc_id per shard come to the driver. Returns first_doc,
    path, docs, ids.
    """
    spark = ids.sparkSession
    counts = sorted((-row["n"], row["id"]) for row in id_counts(ids).collect())
    vocabulary = np.array([i for _, i in counts], dtype="<u4")
    with complete_file(f"{folder}/vocabulary.bin") as out:
        out.write(vocabulary.tobytes())
    rank_of = np.zeros(int(vocabulary.max()) + 1 if len(vocabulary) else 1, dtype=np.uint32)
    rank_of[vocabulary] = np.arange(len(vocabulary), dtype=np.uint32)
    shards = max(math.ceil(-sum(n for n, _ in counts) / shard_ids), 1)
    cuts = ids.approxQuantile("doc_id", [k / shards for k in range(1, shards)], 1 / (8 * shards)) if shards > 1 else []
    shared = spark.sparkContext.broadcast((rank_of, np.array(sorted(set(cuts)), np.int64)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank_of, cuts = shared.value
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                part = batch.slice(lo, 1000)
                values, bounds = joined_values(part.column(1), "<u4")
                control, data, control_bounds, data_bounds = pack_ranks(rank_of[values], bounds)
                shard = np.searchsorted(cuts, part.column(0).to_numpy(), side="left").astype(np.int32)
                columns = [part.column(0), pa.array(shard), pa.array(np.diff(bounds))]
                columns += [binary_column(control, control_bounds), binary_column(data, data_bounds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shard", "n", "control", "data"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        doc_ids, sizes = (np.concatenate([b.column(k).to_numpy() for b in rows]).astype("<i8") for k in (0, 1))
        control, data = ([joined_values(b.column(k), "u1")[0] for b in rows] for k in (2, 3))
        path = f"{folder}/ids-{int(doc_ids[0]):020d}.bin"
        with complete_file(path) as out:
            out.write(MAGIC + np.array([len(doc_ids), sum(map(len, control)), sum(map(len, data))], "<i8").tobytes())
            out.write(doc_ids.tobytes() + sizes.tobytes())
            for block in control + data:
                out.write(block.tobytes())
        columns = [[int(doc_ids[0])], [path], [len(doc_ids)], [int(sizes.sum())]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["first_doc", "path", "docs", "ids"])

    packed = ids.select("doc_id", "ids").mapInArrow(pack, "doc_id long, shard int, n long, control binary, data binary")
    dealt = packed.repartitionById(shards, "shard").sortWithinPartitions("doc_id").drop("shard")
    return dealt.mapInArrow(write, "first_doc long, path string, docs long, ids long")


def read_shards(shards: DataFrame, folder: str) -> DataFrame:
    """Decode shard files: doc_id, start (ids of all documents before it), n_tokens, ids.

    `shards` has a row per file (first_doc, path, ids) and is small: a running sum
    over it gives the place of each file's first id in the whole corpus.
    """
    placed = shards.selectExpr(
        "path", "coalesce(sum(ids) OVER (ORDER BY first_doc ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0L) AS start"
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = None
        for row in (row for batch in batches for row in batch.to_pylist()):
            if vocabulary is None:
                with open_input(f"{folder}/vocabulary.bin") as file:
                    vocabulary = np.frombuffer(file.read(), "<u4")
            with open_input(row["path"]) as file:
                content = file.read()
            if content[:8] != MAGIC:
                raise ValueError(f"{row['path']} is not a token shard")
            docs, codes, size = np.frombuffer(content, "<i8", 3, 8)
            doc_ids, sizes = np.frombuffer(content, "<i8", 2 * docs, 32).reshape(2, docs)
            control = np.frombuffer(content, np.uint8, codes, 32 + 16 * docs)
            data = np.frombuffer(content, np.uint8, size, 32 + 16 * docs + codes)
            ids = vocabulary[unpack_ranks(control, data, sizes)]
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            for lo in range(0, docs, 1000):
                own = bounds[lo : lo + 1001]
                columns = [pa.array(doc_ids[lo : lo + 1000]), pa.array(row["start"] + own[:-1]), pa.array(np.diff(own))]
                columns.append(binary_column(ids[own[0] : own[-1]], (own - own[0]) * 4))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    # A number of partitions given outright keeps Spark from reading all files in one task.
    return placed.repartition(max(shards.count(), 1), "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def write_corpus(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Tokenise `docs` (doc_id, text) into shard files under `folder`; a table of the shards.

    Rows without a doc_id are left out, as a shard cannot place them; documents
    that share a doc_id are all written, one after another. An empty table gives
    no shard.
    """
    spark = docs.sparkSession
    kept = docs.filter("doc_id IS NOT NULL")
    token_ids(kept, tokenizer_path, end_id).write.option("compression", "zstd").parquet(f"{folder}/unranked")
    ids = spark.read.parquet(f"{folder}/unranked")
    write_shards(ids, folder).write.parquet(f"{folder}/shards")
    return spark.read.parquet(f"{folder}/shards")


def digests(encoded: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32, a checksum of the document's ids."""
    return encoded.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def run_token_shards(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the documents of a folder as token shards, read them back and sum them up per document."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    out = new_work_dir(spark, "token-shards")
    shards = write_corpus(spark.read.parquet(table_path(folder, "documents")), out, tokenizer_path)
    return digests(read_shards(shards, out))
