import json
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from matchframe.llm import queries, tokenizer
from matchframe.llm.token_counts import count_tokens
from matchframe.llm.tokenizer import Encoder, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    frame,
    generate_text,
    read_rows,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *"aBs7.,'!<|> \n\r\t\x1c\x85\xa0\u180e \u3000\u0338\u0301éàΣİ語😀▁",
    "  ",
    "'re",
    "<|endoftext|>",
    "<s>",
]
FRAGMENTS += ["語。", "の、", "文，", "語’s", "한」", "क।", "ก…"]


@cache
def whole_text_encoding(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    hf_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name):
    path = Path(tokenizer_path(name))
    return Encoder(path.read_bytes(), path.suffix)


def encode_to_ids(text_encoder, texts):
    ids, counts = text_encoder.ids(pa.array(texts, pa.binary()))
    return [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts))[:-1]]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30).map(
            "".join
        ),
        min_size=1,
    )
)
@example(["▁  ", "a\xa0  b"])
def test_splitting_preserves_token_ids(name, texts):
    assert encode_to_ids(encoder(name), texts) == list(
        map(whole_text_encoding(name), texts)
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_unicode_words_match_reference_token_ids(name):
    rng = random.Random(1)
    letters = [chr(code) for code in range(0x600) if chr(code).isalpha()]
    texts = [
        f"{letter} {letter}{''.join(rng.choices(letters, k=3))}{letter}"
        for letter in letters
    ]
    assert encode_to_ids(encoder(name), texts) == list(
        map(whole_text_encoding(name), texts)
    )


def test_added_token_is_matched_inside_a_word():
    hf_tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILES[0]))
    hf_tokenizer.add_tokens(["ndersta"])
    assert encode_to_ids(
        Encoder(hf_tokenizer.to_str().encode(), ".json"), ["I understand"]
    ) == [hf_tokenizer.encode("I understand").ids]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_long_text_is_encoded_in_short_deduplicated_chunks(name, monkeypatch):
    seen_chunks = []
    original_encode = encoder(name)._encode
    monkeypatch.setattr(
        encoder(name),
        "_encode",
        lambda chunks: seen_chunks.extend(chunks) or original_encode(chunks),
    )
    encode_to_ids(encoder(name), [generate_text(1, 20_000)])
    assert 0 < max(map(len, seen_chunks)) < 100
    assert len(seen_chunks) == len(set(seen_chunks))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_large_non_ascii_text_is_encoded_per_sentence(name, monkeypatch):
    rng = random.Random(2)
    letters = [chr(code) for code in range(0x4E00, 0x5E00)]
    text = "".join(
        "。" + "".join(rng.choices(letters, k=rng.randint(5, 40))) for _ in range(1000)
    )
    single_ids, doubled_ids = map(whole_text_encoding(name), [text, text * 2])
    seen_chunks = []
    original_encode = encoder(name)._encode
    monkeypatch.setattr(
        encoder(name),
        "_encode",
        lambda chunks: seen_chunks.extend(chunks) or original_encode(chunks),
    )
    ids, _ = encoder(name).ids(pa.array([text * 300], pa.binary()))
    assert len(text.encode()) * 300 > 20e6 and max(map(len, seen_chunks)) <= 42
    assert np.array_equal(
        ids, np.append(single_ids, np.tile(doubled_ids[len(single_ids) :], 299))
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_multibyte_punctuation_preserves_token_ids(name):
    rng, punctuation, letters = random.Random(3), *map(
        tokenizer._wide_characters, ["P", "Lo"]
    )
    texts = [
        "".join(rng.choice(letters) + mark * count for count in (1, 2, 1)) + "s"
        for mark in punctuation * 10
    ]
    assert encode_to_ids(encoder(name), texts) == list(
        map(whole_text_encoding(name), texts)
    )


def test_context_sensitive_tokenizer_receives_unsplit_text():
    base_config = json.loads(Path(tokenizer_path(TOKENIZER_FILES[0])).read_text())
    config_json = json.dumps(
        base_config
        | {"normalizer": {"type": "Strip", "strip_left": True, "strip_right": True}}
    )
    text = " words, with spaces "
    assert encode_to_ids(Encoder(config_json.encode(), ".json"), [text]) == [
        Tokenizer.from_str(config_json).encode(text).ids
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "_MEMORY_BYTES", 0)
    texts = [generate_text(2, 300, "bb")] * 2
    assert encode_to_ids(encoder(TOKENIZER_FILES[0]), texts) == list(
        map(whole_text_encoding(TOKENIZER_FILES[0]), texts)
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_match_reference_for_edge_cases_and_long_texts(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(3, 60_000, "cc")]
    rows = collect_sorted_by_id(
        count_tokens(frame(spark, texts), tokenizer_path(name), batch_bytes=64)
    )
    expected = [
        (len((text or "").encode()), len(whole_text_encoding(name)(text or "")))
        for text in texts
    ]
    assert [(row.n_bytes, row.n_tokens) for row in rows] == expected


def test_corpus_token_counts_match_reference(spark, small_dir):
    counts = {
        row["doc_id"]: len(whole_text_encoding(TOKENIZER_FILES[0])(row["text"]))
        for row in read_rows(small_dir)
    }
    actual = {
        row.doc_id: (row.n_tokens, row.over_limit)
        for row in queries.token_counts(spark, small_dir).collect()
    }
    assert actual == {doc_id: (count, count > 1024) for doc_id, count in counts.items()}


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="neither"):
        count_tokens(frame(spark, []), "vocabulary.txt")
