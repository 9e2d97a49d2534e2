"""Test the backtracking BPE encoder and the decoder against the merge-based `tokenizers` implementation."""

import json
import os
import random
from itertools import product
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, unhex
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from ledgerloom.llm import bpe
from ledgerloom.llm.arrays import Ragged
from ledgerloom.llm.bpe import BacktrackingEncoder, BpeCodec
from tests.llm.corpora import documents, make_edge_case_rows, with_clashing_columns
from tests.support import make_df, collect_rows, values

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_TEXTS = [
    "It's THEY'RE we'll 'tis 1234 ½ ²",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "ΟΔΟΣ İstanbul ǅ ẞ é ́ Å",
    "two  spaces,\ttab \n\n ends \u0085 ​᠎\x1f ",
    "漢字かな交じり文 👩‍👩‍👧 \U000e0001",
    "a" * 5001 + " " + "ab" * 3000 + " " + "-" * 4097,
]


def load_public_tokenizer(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of vocabularies")
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def build_tokenizer(merges):
    vocab = [
        *sorted(pre_tokenizers.ByteLevel.alphabet()),
        *dict.fromkeys(map("".join, merges)),
    ]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(vocab)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    tokenizer = load_public_tokenizer(name)
    codec = BpeCodec.from_file(name)
    rng = random.Random(1)
    alphabet = [*map(chr, range(0x3000)), *" '.es" * 2000]
    random_texts = ["".join(rng.choices(alphabet, k=200)) for _ in range(200)]
    docs = with_clashing_columns(
        documents(
            spark, [*enumerate(EDGE_CASE_TEXTS + random_texts), *make_edge_case_rows()]
        )
    )
    rows = collect_rows(
        docs.withColumn("ids", codec.encode("text")).withColumn(
            "decoded", codec.decode("ids")
        )
    )
    assert len(rows) == docs.count()
    for row in rows:
        assert (
            row["ids"]
            == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == tokenizer.decode(row["ids"], skip_special_tokens=False)
        assert name == WORD_BPE or row["decoded"] == (row["text"] or "")


@pytest.mark.parametrize("seed", range(30))
def test_encoder_matches_reference_for_random_merges(seed):
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = rng.choice(vocab), rng.choice(vocab)
        if "".join(pair) not in vocab and len("".join(pair)) < 7:
            merges.append(pair)
            vocab.append("".join(pair))
    tokenizer = build_tokenizer(merges)
    encoder = BacktrackingEncoder(BpeCodec.from_json(tokenizer.to_str()).table)
    words = [
        "".join(letters)
        for length in range(10)
        for letters in product("ab", repeat=length)
    ]
    for words_in_step in (1, 100, len(words)):
        with patch.object(bpe, "_WORDS_IN_STEP", words_in_step):
            ids = encoder.encode(Ragged.from_arrow(pa.array(words)))
        assert [ids[row].tolist() for row in range(len(words))] == [
            tokenizer.encode(word).ids for word in words
        ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_splitter_fast_path_matches_tokenizer_rules(name):
    load_public_tokenizer(name)
    splitter = BpeCodec.from_file(name).splitter
    rng = random.Random(2)
    parts = [
        *"aZéÞßÿ×÷ЖœΣ7'.,;)\"\n\n   \t\r\xa0\u0301\u2028",
        "'s",
        "re",
        "<|endoftext|>",
    ]
    # The last two are deliberately invalid UTF-8.
    parts = [*map(str.encode, parts), b"\xc3", b"\xa9"]
    texts = pa.array(
        [b"".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)]
    )

    def resolve_words(word_ids, words):
        vocab = [*splitter.added, *words.to_pylist()]
        return [
            [vocab[word_id] for word_id in word_ids[row]]
            for row in range(len(word_ids))
        ]

    assert splitter._allows_shortcuts
    assert resolve_words(*splitter.split(texts)) == resolve_words(
        *splitter._split(texts, shortcuts=False)
    )


def test_tokens_span_spaces_when_tokenizer_allows(spark):
    tokenizer = build_tokenizer([("a", "Ġ"), ("aĠ", "b")])
    encoded = documents(spark, [(1, "a b a b")], 1).select(
        BpeCodec.from_json(tokenizer.to_str()).encode("text")
    )
    assert encoded.first()[0] == tokenizer.encode("a b a b").ids


def test_codec_handles_null_empty_and_invalid_input(spark):
    tokenizer = build_tokenizer([])
    codec, (first, second) = (
        BpeCodec.from_json(tokenizer.to_str()),
        tokenizer.encode("é").ids,
    )
    ids_df = make_df(
        spark,
        "place int, ids array<int>",
        enumerate([None, [], [first, None, -1, 10**6, second], [first]]),
    )
    decoded = ids_df.coalesce(1).withColumn("text", codec.decode("ids"))
    assert values(decoded, "place", "text") == list(enumerate(["", "", "é", "�"]))
    # Deliberately invalid UTF-8.
    invalid_df = spark.range(1, numPartitions=1).select(
        unhex(lit("61FF")).cast("string").alias("text")
    )
    assert (
        invalid_df.select(codec.encode("text")).first()[0] == tokenizer.encode("a�").ids
    )
    assert documents(spark, []).select(codec.decode(codec.encode("text"))).isEmpty()


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(build_tokenizer([]).to_str())
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        BpeCodec.from_json(json.dumps(config))
    with pytest.raises(ValueError, match="must come after"):
        BpeCodec.from_json(build_tokenizer([("ab", "c"), ("a", "b")]).to_str())
