"""Tokenize whole documents into a binary column of little-endian uint32 token ids."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tramlake.llm.workers import make_arrow_udf

TOKEN_ID_DTYPE = np.dtype("<u4")

# Size limit of each worker's word-to-ids cache. It keeps the first words seen and never evicts.
REMEMBERED_BYTES = 24 << 20
WORDS_PER_CALL = 256
SEPARATOR = "^"


def tokenize(
    docs: DataFrame, tokenizer_file: str, eos_token_id: int, by_word: bool = False
) -> DataFrame:
    """Return each row's `doc_id` and token `ids`: no special tokens, then a final `eos_token_id`.

    `tokenizer_file` is read on the driver. If the tokenizer drops whitespace, a text's ids are the
    concatenated ids of its words, and `by_word` produces the same ids several times faster by
    encoding each frequent word only once.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if by_word and not Encoder(tokenizer_json).drops_white_space():
        raise ValueError(
            f"{tokenizer_file} encodes white space, so it cannot be applied by word"
        )
    broadcast_json = spark.sparkContext.broadcast(tokenizer_json)
    eos_bytes = np.array(eos_token_id, TOKEN_ID_DTYPE).tobytes()

    def encode(encoder: Encoder, texts: pa.Array) -> pa.Array:
        ids = (encoder.by_word if by_word else encoder.whole)(texts.cast(pa.binary()))
        return pc.binary_join_element_wise(ids, eos_bytes, b"")

    encode_udf = make_arrow_udf(
        spark, encode, "binary", setup=lambda: Encoder(broadcast_json.value)
    )
    return docs.select("doc_id", encode_udf("text").alias("ids"))


class Encoder:
    """Encodes UTF-8 texts as packed token ids, using a tokenizer defined in JSON."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._ids(SEPARATOR.encode())
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()

    def drops_white_space(self) -> bool:
        """Return whether `by_word` and `whole` produce the same ids for a sample text."""
        sample = pa.array([b" one  two,\tthree.\r\n4\x0b\x0c"])
        return self.whole(sample) == self.by_word(sample)

    def whole(self, texts: pa.Array) -> pa.Array:
        """Encode each text directly, without splitting it into words first."""
        return pa.array(
            [self._ids(text).tobytes() for text in texts.to_pylist()], pa.binary()
        )

    def by_word(self, texts: pa.Array) -> pa.Array:
        """Encode the uncached words, then concatenate the ids of each text's words."""
        word_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
        words = word_lists.flatten().view(pa.binary()).dictionary_encode()
        ids = self._of_distinct(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    def _of_distinct(self, words: pa.Array) -> pa.Array:
        word_indices = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))
        uncached_list = uncached.to_numpy(zero_copy_only=False).tolist()
        batches = (
            uncached_list[i : i + WORDS_PER_CALL]
            for i in range(0, len(uncached), WORDS_PER_CALL)
        )
        encoded = pa.array(
            [ids for batch in batches for ids in self._in_one_call(batch)], pa.binary()
        )
        updated_cache = pa.concat_tables(
            [self._known, pa.table({"word": uncached, "ids": encoded})]
        )
        if updated_cache.nbytes <= REMEMBERED_BYTES:
            self._known = updated_cache
        return updated_cache["ids"].combine_chunks().take(cache_indices)

    def _in_one_call(self, words: list[bytes]) -> list[bytes]:
        """Encode words in one call to cut per-call overhead, unless any contains the separator."""
        ids = self._ids(f" {SEPARATOR} ".encode().join(words))
        separator_offsets = (
            np.flatnonzero(np.isin(ids, self._separator)) * TOKEN_ID_DTYPE.itemsize
        )
        if len(separator_offsets) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        id_bytes = ids.tobytes()
        starts = [0, *(separator_offsets + TOKEN_ID_DTYPE.itemsize).tolist()]
        return [
            id_bytes[start:end]
            for start, end in zip(starts, [*separator_offsets.tolist(), None])
        ]

    def _ids(self, text: bytes) -> np.ndarray:
        texts = [text.decode(errors="replace")]
        [encoding] = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(encoding.ids, TOKEN_ID_DTYPE)
