"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rulegauge.llm.arrays import (
    sizes_to_offsets,
    map_batches,
    owners,
    concat_ranges,
    iter_text_chunks,
    to_binaries,
)

_WORD_CACHE_SIZE = 600_000
_WORDS_PER_CALL = 500
_PROBE_TEXT = "It's  the U.S.A.,\nisn't it? See a_b.c(d) etc."


def pack_ids(ids: list[int], id_bytes: int) -> bytes:
    """Pack ids as contiguous little-endian unsigned integers. Raises if an id overflows."""
    return np.array(ids, f"<u{id_bytes}").tobytes()


class _Encoder:
    """Encodes texts as packed token ids, either directly or through a per-word cache."""

    def __init__(self, tokenizer_json: str, id_bytes: int):
        self._id_bytes = id_bytes
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def by_text(self, texts: pa.Array) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        return [pack_ids(encoding.ids, self._id_bytes) for encoding in encodings]

    def by_word(self, texts: pa.Array) -> list[bytes]:
        """Encode by word, lowercasing and splitting off punctuation to reduce cache misses."""
        lowered = pc.ascii_lower(texts)
        spaced = pc.replace_substring_regex(lowered, "([a-z])([[:punct:]])", r"\1 \2")
        words = pc.ascii_split_whitespace(spaced)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()

        encoded = pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()
        for token in self._tokenizer.get_added_tokens_decoder().values():
            for row in pc.indices_nonzero(
                pc.match_substring(texts, token.content)
            ).to_pylist():
                (encoded[row],) = self.by_text(texts.slice(row, 1))
        return encoded

    def _forget(self) -> None:
        # Cache in Arrow: Python objects use several times the memory, which workers never release.
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Return the packed ids of each word, tokenizing and caching any uncached words."""
        positions = pc.index_in(self._words, distinct_words)
        cache_rows = np.full(len(distinct_words), -1)
        cache_rows[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()
        uncached = distinct_words.filter(cache_rows < 0).cast(pa.string())
        cache_rows[cache_rows < 0] = len(self._words) + np.arange(len(uncached))
        chunks = (
            uncached.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(uncached), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays(
            [self._ids, *(self._learn(c.to_pylist()) for c in chunks)]
        )
        self._words = pa.concat_arrays([self._words, uncached])
        return self._ids.take(cache_rows)

    def _learn(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_starts = sizes_to_offsets([len(word) + 1 for word in words])
        token_offsets = np.searchsorted(
            [start for start, _ in encoding.offsets], word_starts
        )
        ids = np.frombuffer(pack_ids(encoding.ids, self._id_bytes), np.uint8)
        return to_binaries(ids, np.diff(token_offsets) * self._id_bytes)


def _pieces(
    doc_ids: pa.Array, encoded: list[bytes], max_length: int, id_bytes: int
) -> pa.RecordBatch:
    token_counts = np.array([len(ids) for ids in encoded]) // id_bytes
    piece_counts = -(-token_counts // max_length)
    doc_rows = owners(piece_counts)
    start = concat_ranges(0, piece_counts) * max_length
    length = np.minimum(token_counts[doc_rows] - start, max_length)
    offsets = (sizes_to_offsets(length) * id_bytes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(encoded))]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_rows),
            "start": start,
            "length": length,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_rows), buffers),
            "doc_tokens": token_counts[doc_rows],
        }
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_length: int,
    id_bytes: int = 4,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it only if it exceeds `max_length`.

    Returns a row per piece: `doc_id`, the piece's `start` and `length` in tokens, the document's
    token count `doc_tokens`, and `ids` as little-endian unsigned integers of `id_bytes` bytes each.

    `tokenizer_file` is a `tokenizers` JSON file and is read on the driver. `by_word` requires a
    tokenizer that ignores case, drops whitespace and splits punctuation from preceding letters;
    others raise a ValueError. It produces the same ids several times faster, since each task
    tokenizes a distinct word only once.

    A null or empty text yields only `eos_id`, and texts are never truncated. Every row is treated
    as a document, even if its id is null or duplicated. Other columns are ignored.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    eos_bytes = pack_ids([eos_id], id_bytes)
    probe_encoder = _Encoder(tokenizer_json.value, id_bytes)
    if by_word and probe_encoder.by_word(
        pa.array([_PROBE_TEXT])
    ) != probe_encoder.by_text(pa.array([_PROBE_TEXT])):
        raise ValueError(
            f"The tokenizer in {tokenizer_file} cannot be applied word by word."
        )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in iter_text_chunks(batches):
            encoder = encoder or _Encoder(tokenizer_json.value, id_bytes)
            texts = chunk["text"].fill_null("")
            encoded = encoder.by_word(texts) if by_word else encoder.by_text(texts)
            yield _pieces(
                chunk["doc_id"],
                [ids + eos_bytes for ids in encoded],
                max_length,
                id_bytes,
            )

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), tokenize, schema
    )
