"""Tokenize texts and split the token ids into pieces that each fit in one training sequence."""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatterlake.llm import arrays

# Maximum total size of the words whose token ids a worker caches.
MEMO_BYTES = 16 << 20

# Each chunk's lookup scans the whole word cache, so use larger chunks to amortize the cost.
_CHUNK_BYTES = 8 << 20


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    max_length: int = 2048,
    end_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of up to ``max_length`` tokens.

    Returns one row per piece, with ``doc_id``, ``piece`` (zero-based index), ``start`` (token
    offset in the document), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Every
    piece except a document's last has ``max_length`` tokens. A null or empty text produces one
    piece containing only ``end_id``. Document ids are passed through, so they may be null or
    duplicated, and duplicate rows produce duplicate pieces. Other columns are dropped.

    ``tokenizer_file`` is in the JSON format of the ``tokenizers`` library and is read only on the
    driver. No special tokens are added, but those that appear literally in a text are recognised.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = documents.sparkSession.sparkContext.broadcast({"definition": definition})
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return texts.mapInArrow(
        partial(_pieces, shared=shared, max_length=max_length, end_id=end_id),
        f"doc_id {texts.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary",
    )


class Encoder:
    """A tokenizer wrapper that caches token ids per word if the tokenizer ignores whitespace.

    Such tokenizers encode words independently, and most words in a corpus are repeats. Other
    tokenizers fall back to encoding whole texts. The token ids are the same either way.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        compact, spaced = self._encode_each(
            pa.array(["a b. c,d", " a \n\t b .  c ,d\r"])
        ).to_pylist()
        self._is_word_wise = compact == spaced
        self._spelling = _build_letter_map(self._tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = self._encode_each(self._words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, with per-text offsets."""
        if not self._is_word_wise:
            encoded = self._encode_each(texts.fill_null(""))
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        words, word_offsets = _split_into_words(texts)
        words = words.dictionary_encode()
        encoded = self._recall(words.dictionary).take(words.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[word_offsets]

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding any cache misses.

        Frequent words tend to appear early, so cached entries are never evicted.
        """
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays([self._ids, self._encode_words(cache_misses)])
        if self._words.nbytes + cache_misses.nbytes <= MEMO_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, cache_misses]), ids
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, passing plain Latin ones directly to the model (several times faster)."""
        letters = set(self._spelling)
        translation_table = str.maketrans(self._spelling)
        tokenize = self._tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            if word and letters.issuperset(word):
                return [
                    token.id for token in tokenize(word.translate(translation_table))
                ]
            return self._tokenizer.encode(word, add_special_tokens=False).ids

        trimmed_words = pc.ascii_trim(words, " \n").to_numpy(False)
        return pa.array(list(map(encode_word, trimmed_words)), pa.list_(pa.uint32()))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        parts = (
            encode(texts[rows].to_pylist())
            for rows in arrays.iter_chunk_slices(texts, 1 << 19)
        )
        return pa.array(
            [encoded.ids for part in parts for encoded in part], pa.list_(pa.uint32())
        )


def _build_letter_map(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each Latin letter that never splits a word to the normalized form the model receives."""
    added = tokenizer.get_added_tokens_decoder().values()
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        normalizer is None
        or pre_tokenizer is None
        or any(tok.content.isalpha() for tok in added)
    ):
        return {}
    letter_map = {}
    for letter in filter(str.isalpha, map(chr, range(0x250))):
        parts = pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(f"a{letter}a"))
        if len(parts) == 1 and (match := re.fullmatch("a(.+)a", parts[0][0])):
            letter_map[letter] = match[1]
    return letter_map


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before spaces and line feeds, and between a letter (a-z) and a full stop or comma.

    Returns the words of all texts, with per-text offsets.
    """
    data, offsets = arrays.utf8_bytes(texts)
    is_boundary = np.append((data == ord(" ")) | (data == ord("\n")), True)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(data, bounds).view(pa.string()), np.searchsorted(
        bounds, offsets
    )


def _pieces(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, max_length: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = Encoder(shared.value["definition"])
    for chunk in arrays.chunks(batches, "text", _CHUNK_BYTES):
        ids, offsets = shared.value["encoder"].encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        token_counts = np.diff(offsets).astype(np.int64) + 1
        n_pieces = -(-token_counts // max_length)
        rows = np.repeat(np.arange(len(chunk)), n_pieces)
        piece_indices = arrays.expand_ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.minimum(
            token_counts[rows] - piece_indices * max_length, max_length
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_length,
                "length": lengths,
                "ids": arrays.to_binary_array(ids, np.append(0, np.cumsum(lengths))),
            }
        )
