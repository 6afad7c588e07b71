"""Tests for the transducer-based BPE tokenizer, using the `tokenizers` library as the reference."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_clashing_columns,
)
from tillbook.llm import bpe
from tillbook.llm.bpe.lexicon import compile_lexicon

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "\x85",
    "'",
    "'s",
    "'ll",
    "'re",
    "'T",
    "l",
    "e",
    "d",
    "the",
    "aaaa",
    "42",
    "½",
    "٣",
    "!",
    "...",
    "é",
    "é",
    "漢字",
    "🙂",
    "\x00",
    "<|endoftext|>",
    "<|",
    "endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


@pytest.mark.parametrize("lexicon_words", [0, 40, 5000])
def test_token_ids_match_reference_for_any_lexicon_size(
    spark, tokenizer_file, library, lexicon_words
):
    rng = random.Random(lexicon_words)
    fuzzed_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(3000)
    ]
    long_words = [
        "a" * 5001,
        " " * 700 + "x",
        random_text(3000, 1).replace(" ", ""),
        "=-" * 400,
        "漢字" * 300,
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(fuzzed_texts + long_words, 100))
    docs = with_clashing_columns(documents(spark, rows))
    round_trip = bpe.compile_tokenizer(docs, tokenizer_file, lexicon_words).round_trip()
    expected = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in rows
    ]
    assert sort_rows(
        docs.select("doc_id", round_trip["ids"], round_trip["decoded"]).collect()
    ) == sort_rows(expected)


def test_decode_matches_reference_and_inverts_encode(spark, tokenizer_file, library):
    rng = random.Random(2)
    id_lists = [
        [rng.choice([*range(100, 256), 50256, 60000, 1169]) for _ in range(i % 9)]
        for i in range(400)
    ]
    docs = documents(spark, [(1, "Ünï 🙂 it's")])
    tokenizer = bpe.compile_tokenizer(docs, tokenizer_file)
    ids_df = documents(
        spark,
        [*enumerate(id_lists), (-1, None), (-2, [None, -7, 1169])],
        "doc_id long, ids array<long>",
    )
    expected = dict(
        enumerate(library.decode_batch(id_lists, skip_special_tokens=False))
    ) | {-1: "", -2: "the"}
    assert dict(ids_df.select("doc_id", tokenizer.decode("ids")).collect()) == expected
    assert docs.select(tokenizer.decode(tokenizer.encode())).first()[0] == "Ünï 🙂 it's"


def test_transducer_shares_suffixes_and_rejects_unknown_words():
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"": (), b"ed": (3,), b"ing": (4, 5)}
    entries = {
        stem + suffix: (stem_id, *suffix_ids)
        for stem, stem_id in stems.items()
        for suffix, suffix_ids in suffixes.items()
    }
    lexicon = compile_lexicon(entries)
    # One start state, four stem states, three intermediate suffix states and one end state.
    assert len(lexicon.final_outputs) == 9
    (word_indices, token_ids), rejected = lexicon.look_up(
        pa.array([*entries, b"wal", b"walki", b"talkeds", b"x", b""])
    )
    assert [tuple(token_ids[word_indices == i]) for i in range(6)] == list(
        entries.values()
    )
    assert rejected.tolist() == [6, 7, 8, 9, 10]


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.compile_tokenizer(
            documents(spark, []),
            os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json"),
        )
