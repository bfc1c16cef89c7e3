"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from array import array
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from milepost.llm.batches import as_bytes, slice_batches
from milepost.llm.frames import text_or_empty

ID_BYTES = 4
WORD_CACHE_SIZE = (
    690_000  # About 100 MB, just below the size at which the dict's hash table doubles
)
PUNCTUATION = b".,;:!?#$%&*)"
PROBE_TEXT = " It's the  Tokenizer's\nturn, so: don't merge (12.5%) \t unsplittable Words!? ".encode()


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result into pieces of at most `capacity` ids.

    Returns (doc_id, piece, start, length, ids), where `ids` holds little-endian unsigned 32-bit integers.
    `tokenizer_path` points to a `tokenizers` JSON file, which is only read on the driver. Set `by_word`
    for a tokenizer that lowercases, drops whitespace and splits on punctuation: each worker then caches
    word encodings, which is several times faster. Raises ValueError if a probe text shows that the
    tokenizer is incompatible with `by_word`.

    A null or empty text yields only the end id, and a long text yields multiple pieces. Null and duplicate
    document ids are preserved, and each row is tokenized independently. Other columns are ignored.
    Empty input produces empty output.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_word and (probe := _CachingEncoder(definition)).encode_by_word(
        PROBE_TEXT
    ) != probe.encode(PROBE_TEXT):
        raise ValueError(f"{tokenizer_path} does not encode word by word")
    # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
    worker_state = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            if "encoder" not in worker_state.value:
                worker_state.value["encoder"] = _CachingEncoder(
                    worker_state.value["definition"]
                )
            encoder, end_bytes = worker_state.value["encoder"], end_id.to_bytes(
                ID_BYTES, "little"
            )
            encode = encoder.encode_by_word if by_word else encoder.encode
            pieces = [
                (row_index, piece_index, ids[offset : offset + capacity * ID_BYTES])
                for row_index, ids in enumerate(
                    encode(text) + end_bytes for text in as_bytes(batch["text"])
                )
                for piece_index, offset in enumerate(
                    range(0, len(ids), capacity * ID_BYTES)
                )
            ]
            row_indices, piece_indices, ids = map(list, zip(*pieces))
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": pa.array(piece_indices, pa.int32()),
                "ids": ids,
            }
            yield pa.record_batch(columns)

    texts = docs.select(docs["doc_id"].cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, ids binary"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L AS start",
        f"length(ids) DIV {ID_BYTES} AS length",
        "ids",
    )


class _CachingEncoder(dict):
    """A tokenizer with a bounded per-word cache. Entries are never evicted, since frequent words appear early."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model

    def encode(self, text: bytes) -> bytes:
        return array(
            "I",
            self.tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids,
        ).tobytes()

    def encode_by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        stripped = word.rstrip(PUNCTUATION)
        if len(stripped) < len(word) and stripped[-1:].isalpha():
            return self[stripped] + self[word[len(stripped) :]]
        if word.isalpha():
            # Alphabetic words can skip pre-tokenization, which dominates the tokenizer's runtime.
            ids = array(
                "I", [token.id for token in self.model.tokenize(word.decode().lower())]
            ).tobytes()
        else:
            ids = self.encode(word)
        if len(self) < WORD_CACHE_SIZE and len(word) <= 32:
            self[word] = ids
        return ids
