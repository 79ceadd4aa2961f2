"""Tests for BPE encoding and decoding against the ``tokenizers`` library and a naive merge implementation."""

import json
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    table,
    with_conflicting_columns,
)
from wardlake.llm.bpe import (
    BpeCodec,
    decode_documents,
    encode_documents,
    round_trip_documents,
)
from wardlake.llm.prefix_encoding import CHAR_TO_BYTE, PrefixEncoder

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    "　",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "́",
    "Σ",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request):
    return str(Path(os.environ["TOKENIZER_DIR"], request.param))


@pytest.fixture(scope="module")
def by_library(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)

    def round_trip(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return (
            len(ids),
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False),
        )

    return round_trip


@pytest.fixture(scope="module")
def codec(tokenizer_file):
    return BpeCodec(Path(tokenizer_file).read_text(encoding="utf-8"))


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_codec_matches_tokenizers_library_on_arbitrary_text(codec, by_library, texts):
    ids = codec.encode(pa.array(texts))
    assert list(zip(ids.to_pylist(), codec.decode(ids).to_pylist())) == [
        by_library(text)[1:] for text in texts
    ]


def test_document_round_trip_matches_tokenizers_library(
    spark, tokenizer_file, by_library
):
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(FRAGMENTS),
        prose(1, 20_000),
        prose(2, 3_000).replace(" ", "").replace(".", ""),
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "one"), (4, "other")]
    docs = with_conflicting_columns(create_documents_df(spark, rows)).coalesce(1)
    expected = [(doc_id, *by_library(text)) for doc_id, text in rows]
    assert_same_rows(round_trip_documents(docs, tokenizer_file), expected)
    null_tokens_df = table(
        spark, [(99, None)], doc_id=pa.int64(), token_ids=pa.binary()
    )
    encoded_df = (
        encode_documents(docs, tokenizer_file).drop("n_tokens").union(null_tokens_df)
    )
    assert_same_rows(
        decode_documents(encoded_df, tokenizer_file), [*expected, (99, 0, b"", "")]
    )


@pytest.mark.parametrize("seed", range(30))
def test_prefix_encoder_matches_naive_bpe_on_random_vocabularies(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(
            tokens, [1 / len(token) ** 2 for token in tokens], k=2
        )
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append([left, right])
    vocabulary = {
        token: token_id for token_id, token in enumerate([*tokens[3:], *CHAR_TO_BYTE])
    }

    def naive_encode(word):
        parts = list(word)
        while candidates := [
            (merges.index(parts[n : n + 2]), n)
            for n in range(len(parts))
            if parts[n : n + 2] in merges
        ]:
            rank, position = min(candidates)
            parts[position : position + 2] = ["".join(merges[rank])]
        return [vocabulary[part] for part in parts]

    words = ["".join(rng.choices("aaabbc", k=rng.randint(1, 20))) for _ in range(250)]
    ids, counts = PrefixEncoder({"vocab": vocabulary, "merges": merges}).encode(words)
    assert ids.tolist() == [token for word in words for token in naive_encode(word)]
    assert counts.tolist() == [len(naive_encode(word)) for word in words]


@pytest.mark.parametrize(
    "change",
    [{"dropout": 0.1}, {"merges": [["ab", "c"], ["a", "b"]]}, {"vocab": {"a": 0}}],
)
def test_rejects_unsupported_tokenizer_model(spark, tokenizer_file, tmp_path, change):
    tokenizer_config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    tokenizer_config["model"] |= change
    (tmp_path / "changed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError):
        encode_documents(create_documents_df(spark, []), str(tmp_path / "changed.json"))
