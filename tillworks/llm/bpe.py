"""Byte-pair encoding and decoding of a corpus, using the vocabulary in a `tokenizer.json` file.

Each slice of texts is pre-tokenized into words in one pass. Only distinct words missing from the
worker's cache are encoded, as a batch, by the merge rounds of `merges.MergeTable`.
"""

import json
import os
import re
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillworks.llm.batches import (
    as_bytes,
    as_strings,
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    share,
    sliced_udf,
)
from tillworks.llm.columns import text_or_empty, with_struct_fields
from tillworks.llm.merges import MergeTable
from tillworks.llm.word_splitting import WordSplitter

SLICE_BYTES = 2 << 20

# These limits cap each worker's cache of encoded words at about 80 MB.
_REMEMBERED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 24


def _byte_alphabet() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in characters
    ]


class BytePairCodec:
    """BPE codec that matches the `tokenizers` library, without adding or skipping special tokens.

    `config` is the parsed content of a byte-level BPE tokenizer file. Its truncation and padding
    settings are ignored, and unsupported settings are rejected.
    """

    def __init__(self, config: dict):
        self._require_supported(config)
        model = config["model"]
        alphabet = _byte_alphabet()
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._splitter = WordSplitter(config["normalizer"], config["pre_tokenizer"])
        self._merges = MergeTable(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs],
            longest_token=max(map(len, vocabulary)),
        )
        self._inner_symbols = np.array([vocabulary[char] for char in alphabet])
        self._final_symbols = np.array(
            [vocabulary[char + word_suffix] for char in alphabet]
        )
        self._known: dict[bytes, bytes] = {}

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._separator = b"" if config["decoder"] else b" "
        char_to_byte = (
            {char: byte for byte, char in enumerate(alphabet)}
            if config["decoder"]
            else {}
        )
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= {*token}
                else token.encode()
            )
            for token, token_id in (vocabulary | self._added).items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()
        )

    @staticmethod
    def _require_supported(config: dict) -> None:
        model = config["model"]
        decoder = config["decoder"]
        options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        flags = (
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if config["normalizer"] else []),
        )
        if model["type"] != "BPE" or any(map(model.get, options)):
            raise ValueError(
                f"unsupported model: only BPE without {', '.join(options)}"
            )
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"unsupported decoder: {decoder}")
        if any(token[flag] for token in config["added_tokens"] for flag in flags):
            raise ValueError(
                f"unsupported added tokens: only those without {', '.join(flags)}"
            )

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "BytePairCodec":
        """Load the tokenizer file `name` from `directory`, which defaults to `$TOKENIZER_DIR`."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        return cls(json.loads(path.read_text(encoding="utf-8")))

    @property
    def greatest_id(self) -> int:
        """The maximum token ID in the vocabulary, including added tokens."""
        return len(self._spellings) - 1

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs. Null texts produce empty lists."""
        segments = []
        text_bounds = [0]
        added_ids = []
        added_positions = []
        for text in as_strings(texts):
            first, *rest = self._added_pattern.split(text)
            segments.append(first)
            for token, segment in zip(rest[::2], rest[1::2]):
                added_ids.append(self._added[token])
                added_positions.append(len(segments))
                segments.append(segment)
            text_bounds.append(len(segments))

        ids, offsets = self._encode_segments(segments)
        ids = np.insert(ids, offsets[added_positions], added_ids)
        offsets = offsets[text_bounds] + np.searchsorted(added_positions, text_bounds)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode token ID lists, treating null lists as empty and skipping null or unknown IDs."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens.drop_null())
        texts = pc.binary_join(
            token_lists, pa.scalar(self._separator, pa.large_binary())
        )
        return pa.array(as_strings(texts), pa.string())

    def _encode_segments(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode segments with no added tokens, returning flattened IDs and per-segment offsets."""
        data, word_offsets, segment_offsets = self._splitter.split(segments)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        packed, offsets = flatten_bytes(
            self._recall(words.dictionary).take(words.indices)
        )
        return packed.view(np.int32), offsets[segment_offsets] // 4

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return each distinct word's token IDs as packed integers, using the cache if possible."""
        if len(self._known) > _REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            for word in list(islice(reversed(self._known), _REMEMBERED_WORDS // 5)):
                del self._known[word]
        word_bytes = as_bytes(words)
        encoded = list(map(self._known.get, word_bytes))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            cache_misses,
            as_bytes(self._merge(words.take(np.array(cache_misses, np.int64)))),
        ):
            encoded[i] = ids
            if len(word_bytes[i]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[word_bytes[i]] = ids
        return pa.array(encoded, pa.large_binary())

    def _merge(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        symbols = self._inner_symbols[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final_symbols[data[last_indices]]
        ids, lengths = self._merges.apply(symbols, np.diff(offsets))
        return unflatten_bytes(ids.astype(np.int32), 4 * lengths_to_offsets(lengths))


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add or replace the `ids` column with the token IDs of the full `text`.

    Null and empty texts produce empty arrays. Rows are encoded independently, regardless of their
    other columns, so duplicates are preserved and empty input returns no rows. When a pair occurs
    more than once in a word, the leftmost occurrence is merged first.
    """
    broadcast_codec = share(docs.sparkSession, codec)
    encode_udf = sliced_udf(
        lambda texts: broadcast_codec.value.encode(texts), "array<int>", SLICE_BYTES
    )
    return docs.withColumn("ids", encode_udf(text_or_empty()))


def decode_documents(rows: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add or replace the `decoded` column with the text decoded from `ids`.

    A null array produces an empty string, and null or unknown IDs are skipped. If the tokenizer
    has no decoder, the raw token strings are joined with spaces.
    """
    broadcast_codec = share(rows.sparkSession, codec)
    decode_udf = sliced_udf(lambda ids: broadcast_codec.value.decode(ids), "string")
    return rows.withColumn("decoded", decode_udf(col("ids").cast("array<int>")))


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Run the equivalent of `encode_documents` then `decode_documents` in a single Python UDF."""
    broadcast_codec = share(docs.sparkSession, codec)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast_codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, broadcast_codec.value.decode(ids)], ["ids", "decoded"]
        )

    round_trip_udf = sliced_udf(
        encode_and_decode, "ids array<int>, decoded string", SLICE_BYTES
    )
    return with_struct_fields(docs, round_trip_udf(text_or_empty()))
