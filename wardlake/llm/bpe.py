"""Encode documents to token ids and decode them, using byte-level BPE files from the ``tokenizers`` library.

Words are encoded by ``prefix_encoding``. Only the library's normalizer and pre-tokenizer are used, because their
Unicode tables are part of a tokenizer's definition.
"""

import json
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Tokenizer

from wardlake.llm.batches import (
    WHITESPACE_MASK,
    make_byte_mask,
    from_bytes,
    slice_batches,
    translate_bytes,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from wardlake.llm.corpus import text_or_empty
from wardlake.llm.prefix_encoding import CHAR_TO_BYTE, PrefixEncoder, validate_bpe_model

_WHITESPACE_LEAD_BYTES = WHITESPACE_MASK | make_byte_mask([0xC2, 0xE1, 0xE2, 0xE3])
_CACHE_ENTRIES, _LONGEST_CACHED = 500_000, 32
_ENCODED_SCHEMA = "doc_id long, n_tokens long, token_ids binary"


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens`` and ``token_ids`` packed as little-endian uint32.

    No tokens are added and no truncation or padding is applied. Special tokens in the text are mapped to their ids.
    Null and empty texts produce no tokens. Rows are encoded independently, without a shuffle, so ``doc_id`` may be
    null or duplicated. ``tokenizer_file`` is read on the driver.
    """
    return _apply_codec(docs, tokenizer_file, encode=True, decode=False)


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return the ``encode_documents`` columns plus the decoded ``text``, including special tokens.

    If the tokenizer has no decoder, the raw tokens are joined with spaces. Null ``token_ids`` are treated as empty.
    """
    return _apply_codec(encoded_df, tokenizer_file, encode=False, decode=True)


def round_trip_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply ``encode_documents`` and then ``decode_documents`` in a single pass through the Python worker."""
    return _apply_codec(docs, tokenizer_file, encode=True, decode=True)


def _apply_codec(
    df: DataFrame, tokenizer_file: str, encode: bool, decode: bool
) -> DataFrame:
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _validate_tokenizer(json.loads(definition))
    broadcast_state = df.sparkSession.sparkContext.broadcast({"definition": definition})

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers retain broadcast values between tasks, so storing the codec there reuses it and its cache.
        if "codec" not in broadcast_state.value:
            broadcast_state.value["codec"] = BpeCodec(
                broadcast_state.value["definition"]
            )
        codec = broadcast_state.value["codec"]
        for batch in slice_batches(batches, "input"):
            ids = codec.encode(batch["input"]) if encode else batch["input"]
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(get_bytes_and_offsets(ids)[1]) // 4,
                "token_ids": ids,
            }
            yield pa.record_batch(
                columns | ({"text": codec.decode(ids)} if decode else {})
            )

    input_col = text_or_empty() if encode else coalesce("token_ids", lit(b""))
    input_df = df.select(col("doc_id").cast("long"), input_col.alias("input"))
    return input_df.mapInArrow(
        convert_batches, _ENCODED_SCHEMA + (", text string" if decode else "")
    )


class BpeCodec:
    """Batch encoder and decoder built from a JSON tokenizer definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._words = PrefixEncoder(config["model"])
        steps = {name: config[name] for name in ("normalizer", "pre_tokenizer")}
        splitter = Tokenizer.from_str(
            json.dumps(steps | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalize = (
            splitter.normalizer.normalize_str
            if splitter.normalizer is not None
            else str
        )
        self._split = splitter.pre_tokenizer.pre_tokenize_str
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_token_pattern or '(?!)'})").split
        self._cached_chunks = pa.array([], pa.string())
        self._cached_ids = pa.array([], pa.binary())

        id_to_token = {
            token_id: token
            for token, token_id in (config["model"]["vocab"] | self._added).items()
        }
        self._spaced = config["decoder"] is None
        to_bytes = str.encode if self._spaced else _token_to_bytes
        self._spellings = pa.array(
            [
                to_bytes(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text.

        Texts are split into chunks before each space that precedes a word, and each distinct chunk is encoded once.
        """
        data, offsets = get_bytes_and_offsets(texts)
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[: max(len(data) - 1, 0)] = (data[:-1] == ord(" ")) & translate_bytes(
            ~_WHITESPACE_LEAD_BYTES, data[1:]
        )
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        chunks = from_bytes(data, boundaries).dictionary_encode()
        ids, id_offsets = get_bytes_and_offsets(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return from_bytes(
            ids, id_offsets[np.searchsorted(boundaries, offsets)], pa.binary()
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(packed_ids)
        tokens = pa.ListArray.from_arrays(
            offsets // 4, self._spellings.take(data.copy().view("<u4"))
        )
        if self._spaced:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token ids of each chunk, encoding any cache misses.

        The cache never evicts, because the first chunks seen include all the frequent ones.
        """
        cache_indices = pc.index_in(chunks, self._cached_chunks)
        new_chunks = chunks.filter(cache_indices.is_null())
        new_ids = self._encode_chunks(new_chunks.to_numpy(False))
        ids = pc.replace_with_mask(
            self._cached_ids.take(cache_indices), cache_indices.is_null(), new_ids
        )
        cacheable = np.flatnonzero(
            pc.binary_length(new_chunks).to_numpy() <= _LONGEST_CACHED
        )
        if len(to_cache := cacheable[: _CACHE_ENTRIES - len(self._cached_chunks)]):
            self._cached_chunks = pa.concat_arrays(
                [self._cached_chunks, new_chunks.take(to_cache)]
            )
            self._cached_ids = pa.concat_arrays(
                [self._cached_ids, new_ids.take(to_cache)]
            )
        return ids

    def _encode_chunks(self, chunks: Iterable[str]) -> pa.Array:
        words = []
        chunk_offsets = [0]
        added_token_ids = {}
        for chunk in chunks:
            for part in self._around_added(chunk):
                if part in self._added:
                    # Insert a single-symbol placeholder; its id is replaced with the added token's id below.
                    added_token_ids[len(words)] = self._added[part]
                    words.append("!")
                else:
                    words += [word for word, _ in self._split(self._normalize(part))]
            chunk_offsets.append(len(words))
        ids, counts = self._words.encode(words)
        offsets = lengths_to_offsets(counts)
        ids[offsets[list(added_token_ids)]] = list(added_token_ids.values())
        return from_bytes(
            ids.astype("<u4").view(np.uint8), 4 * offsets[chunk_offsets], pa.binary()
        )


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(CHAR_TO_BYTE.get, token))
        if CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _validate_tokenizer(tokenizer: dict) -> None:
    """Raise ``ValueError`` if the tokenizer definition uses features that this codec cannot reproduce exactly."""
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if (
        last_step.get("type") != "ByteLevel"
        or (tokenizer["decoder"] or last_step)["type"] != "ByteLevel"
    ):
        raise ValueError("only byte-level tokenizers are supported")
    if last_step is pre_tokenizer and not pre_tokenizer["use_regex"]:
        raise ValueError("the tokenizer must split texts into words")
    for token in tokenizer["added_tokens"]:
        normalized = token["normalized"] and tokenizer["normalizer"]
        if (
            normalized
            or " " in token["content"]
            or any(map(token.get, ("single_word", "lstrip", "rstrip")))
        ):
            raise ValueError(
                f"the added token {token['content']!r} depends on the text around it"
            )
    validate_bpe_model(tokenizer["model"])
