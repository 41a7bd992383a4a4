"""Tokenize documents using a vocabulary file from the ``tokenizers`` library.

Token ids are stored as binary values of little-endian unsigned integers, which can be read with
``numpy.frombuffer`` and are much cheaper for Spark to process than array columns.
"""

import functools
import os
import uuid
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from lotledger.llm import arrays, corpus

WORD_VOCABULARY = "word_bpe_49k.json"

_BATCH_BYTES = 6 << 20
_MAX_CACHE_BYTES = 48 << 20
_WORDS_PER_CHUNK = 512
# A word of Latin letters, optionally followed by a period or a comma.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
_PROBE_TEXT = "The end. Año,  über\tit's A.B, 1234\n\n x-ray (Twice), THE End"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class DocumentTokenizer:
    """Encodes whole texts without special tokens, and appends the token or id ``end`` to each.

    ``dtype`` is the token id type: two bytes wide if the vocabulary fits, otherwise four.
    The vocabulary is read on the driver and broadcast, so executors do not need the file.
    """

    def __init__(self, tokenizer_path: str, end: int | str = "<|endoftext|>") -> None:
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        vocabulary = Tokenizer.from_str(self._definition).get_vocab()
        self.end_id = end if isinstance(end, int) else vocabulary[end]
        self.n_ids = max(self.end_id, *vocabulary.values()) + 1
        self.dtype = np.dtype("<u2" if self.n_ids <= 2**16 else "<u4")

    def encode(self, docs: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``doc_id``, ``passthrough_cols``, ``n_tokens`` and ``ids``, without a shuffle.

        A null or empty text yields only the end id. Invalid UTF-8 is replaced with U+FFFD.
        """
        definition = docs.sparkSession.sparkContext.broadcast(self._definition)
        job = uuid.uuid4().hex
        dtype = self.dtype
        end_id = self.end_id

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            data, offsets = arrays.to_flat_bytes(
                _get_cached_encoder(job, definition.value, dtype).encode(texts)
            )
            offsets = offsets // dtype.itemsize
            ids = np.insert(data.view(dtype), offsets[1:], end_id)
            offsets += np.arange(len(offsets))
            return [pa.array(np.diff(offsets)), arrays.to_binary_array(ids, offsets)]

        text = make_valid_utf8(corpus.text_or_empty()).alias("text")
        texts = docs.select(corpus.document_id(), *passthrough_cols, text)
        return arrays.map_column(
            texts, "text", encode_batch, "n_tokens long, ids binary", _BATCH_BYTES
        )


class _CachingEncoder:
    """Tokenizes each distinct word once, if that gives the same ids as tokenizing the whole text.

    This holds for tokenizers that ignore case and whitespace and split off punctuation, which are
    detected with a probe text. Others fall back to whole texts, which is several times slower.
    """

    def __init__(self, definition: str, dtype: np.dtype) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._dtype = dtype
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        tokens = self._tokenizer.get_vocab().items()
        self._word_ends = np.array(
            [n for token, n in tokens if suffix and token.endswith(suffix)]
        )
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self._splits_words = self._by_words(probe).equals(self._by_library(probe))

    def encode(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        return self._by_words(texts) if self._splits_words else self._by_library(texts)

    def _by_words(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        encoded_words = words.flatten().dictionary_encode()
        parts = pc.ascii_split_whitespace(_normalize_words(encoded_words.dictionary))
        encoded_parts = parts.flatten().dictionary_encode()
        cache_rows = self._learn(encoded_parts.dictionary)[
            encoded_parts.indices.to_numpy()
        ]
        ids_by_word = arrays.concat_binary_groups(
            self._ids.take(cache_rows), parts.offsets.to_numpy()
        )
        return arrays.concat_binary_groups(
            ids_by_word.take(encoded_words.indices), words.offsets.to_numpy()
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache row index of each distinct word, tokenizing and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_rows = arrays.lookup_row_indices(self._words, words)
        misses = np.flatnonzero(cache_rows < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(words.take(misses), _PLAIN_WORD_PATTERN)
        )
        plain_words = words.take(misses[is_plain])
        other_words = words.take(misses[~is_plain])
        cache_rows[np.append(misses[is_plain], misses[~is_plain])] = len(
            self._words
        ) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._in_sentences(plain_words), self._by_library(other_words)]
        )
        self._words = pa.concat_arrays([self._words, plain_words, other_words])
        return cache_rows

    def _in_sentences(self, words: pa.Array) -> pa.Array:
        """Tokenize words in space-joined chunks, which costs half as much as one at a time.

        Falls back to one at a time if end-of-word tokens do not identify the word boundaries.
        """
        if len(self._word_ends):
            chunk_offsets = [*range(0, len(words), _WORDS_PER_CHUNK), len(words)]
            chunks = pc.binary_join(pa.ListArray.from_arrays(chunk_offsets, words), " ")
            ids = arrays.to_flat_bytes(self._by_library(chunks))[0].view(self._dtype)
            end_offsets = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
            if len(end_offsets) == len(words):
                return arrays.to_binary_array(ids, np.append(0, end_offsets))
        return self._by_library(words)

    def _by_library(self, texts: pa.Array) -> pa.Array:
        ids, offsets = [], [0]
        for text in texts.to_numpy(zero_copy_only=False):
            ids += self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
            offsets.append(len(ids))
        return arrays.to_binary_array(np.array(ids, self._dtype), offsets)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase plain words and split off their punctuation to reduce cardinality."""
    normalized = pc.replace_substring(
        pc.replace_substring(pc.ascii_lower(words), ".", " ."), ",", " ,"
    )
    return pc.if_else(
        pc.match_substring_regex(words, _PLAIN_WORD_PATTERN), normalized, words
    )


@functools.lru_cache(maxsize=1)
def _get_cached_encoder(job: str, definition: str, dtype: np.dtype) -> _CachingEncoder:
    """Return one encoder per worker and job, so that the job's tasks share its word cache."""
    return _CachingEncoder(definition, dtype)
