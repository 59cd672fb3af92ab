"""Byte-level BPE token ids of texts, and the bytes that ids stand for.

The ranks come from a `.tiktoken` rank file. The file is read once on the
driver and travels with the tasks, so executors need no copy of it. Texts
longer than `SLICE_CHARS` are encoded in slices cut in front of a white-space
character that follows another kind of character: no piece of the split
pattern crosses such a place, so the ids equal those of the whole text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Split pattern that the rank files were made with.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

RANK_FILE = "byte_bpe_50k.tiktoken"
SLICE_CHARS = 1 << 20

_SAFE_CUT = re.compile(r"(?<=[0-9A-Za-z.,;:!?])(?= [0-9A-Za-z])")


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """Content of a rank file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def safe_slices(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """The text in slices of about `size` characters whose token ids can be joined."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_texts(df: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: the id column and `token_ids` array<int>.

    A null or empty text has no tokens. Special-token strings are ordinary
    text. Rows are kept as they come, repeated ones included.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            ids, lengths = [], np.zeros(batch.num_rows + 1, dtype=np.int32)
            for row, text in enumerate(batch.column(1)):
                for piece in safe_slices(text.as_py() or ""):
                    ids.append(encoding.encode_to_numpy(piece, disallowed_special=()))
                    lengths[row + 1] += len(ids[-1])
            values = np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32)
            tokens = pa.ListArray.from_arrays(np.cumsum(lengths, dtype=np.int32), values)
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens], names=[id_col, "token_ids"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, token_ids array<int>")


def decode_tokens(df: DataFrame, ranks: bytes, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """The id and token columns with `decoded`, the raw bytes that the ids stand for (null ids: no bytes)."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            lists = batch.column(1)
            ids, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
            decoded = [encoding.decode_bytes(ids[start:end].tolist()) for start, end in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             names=[id_col, ids_col, "decoded"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, ids_col).mapInArrow(
        run, f"`{id_col}` {kind}, `{ids_col}` array<int>, decoded binary")


def token_digests(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per row of decode_tokens: n_tokens, and SHA-256 of the ids (joined by a space) and of the decoded bytes."""
    return df.select(
        id_col, F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
