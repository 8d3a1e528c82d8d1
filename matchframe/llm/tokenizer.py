"""Compute token ids and counts for Arrow batches, exactly matching the underlying tokenizer library.

Texts are split into chunks at boundaries that cannot affect tokenization: before whitespace, and before
punctuation that follows a letter, including in scripts without spaces. The library therefore only receives
words or clauses, regardless of text length, although a span with no such boundary must be passed whole.
Splitting also avoids most of the work, since each worker encodes a distinct chunk once and caches the result.
"""

import json
import os
import re
import string
import struct
import unicodedata
from collections.abc import Callable, Iterable
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from matchframe.llm.batches import binary_array, concat_texts, sizes_to_offsets

ID_TYPE = np.dtype("<u4")

_PARTS_PER_CALL = 4096
# Per-worker cache size limit. Chunks that do not fit are re-encoded when they next occur.
_MEMORY_BYTES = 80 << 20
_BYTES_PER_ENTRY = 110
# Maps the vocabulary symbols for space and newline back to plain characters.
_PLAIN_SPELLING = str.maketrans("▁ĠĊ", "  \n")
# Non-ASCII whitespace and the SentencePiece space symbol, each with its UTF-8 bytes packed into an integer.
_WIDE_SPACES = [
    int.from_bytes(ch.encode())
    for ch in map(chr, range(0x80, 0x3001))
    if ch.isspace() or ch == "▁"
]
# Normalisers that transform Latin, Greek and Cyrillic letters independently of the surrounding letters.
_LETTERWISE_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_LETTERS = [chr(code) for code in range(0x500) if chr(code).isalpha()]
_PROBE_ENDS = [
    "a",
    "Z",
    "7",
    "é",
    "Σ",
    "語",
    ".",
    "'",
    "’",
    " ",
    "\u00a0",
    "\u2003",
    "\n",
    "<|endoftext|>",
]
_PROBE_STARTS = [
    "",
    "s",
    "Word",
    "inWORDs",
    "long" * 40,
    "12",
    " x",
    "\n",
    "!",
    "\u0301",
]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _candidate_split_points(vocabulary: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs between which a text may be split.

    Candidates are whitespace after non-whitespace, and punctuation after an ASCII letter. Pairs that
    occur within a token are excluded.
    """
    can_split = np.zeros((256, 256), bool)
    can_split[:, list(b" \n")] = True
    can_split[[code for code in range(0x80) if chr(code).isspace()]] = False
    can_split[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    token_bytes = np.frombuffer(
        "\t".join(vocabulary).translate(_PLAIN_SPELLING).encode(), np.uint8
    )
    can_split[token_bytes[:-1], token_bytes[1:]] = False
    return can_split


def _follows_wide_space(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    last_three = sum(
        data.take(offsets - lag, mode="clip").astype(np.int32) << 8 * (lag - 1)
        for lag in (1, 2, 3)
    )
    return np.isin(last_three, _WIDE_SPACES) | np.isin(
        last_three & 0xFFFF, _WIDE_SPACES
    )


def _wide_characters(kind: str) -> str:
    """Return the 3-byte UTF-8 characters in NFC whose category starts with ``kind`` in both 3.2 and current Unicode."""
    legacy = (
        ch
        for ch in map(chr, range(0x800, 0x10000))
        if unicodedata.ucd_3_2_0.category(ch).startswith(kind)
    )
    stable = (ch for ch in legacy if unicodedata.category(ch).startswith(kind))
    return "".join(ch for ch in stable if unicodedata.is_normalized("NFC", ch))


def _code_table(characters: Iterable[str]) -> np.ndarray:
    return np.bincount(np.fromiter(map(ord, characters), int), minlength=0x10000) > 0


def _marks_after_letters(
    data: np.ndarray, is_letter: np.ndarray, is_punctuation: np.ndarray
) -> np.ndarray:
    """Find the offsets of 3-byte punctuation following a 3-byte letter, such as at the end of a Chinese sentence."""
    starts = np.flatnonzero(data >> 4 == 0xE)
    code_points = sum(
        (data[starts + i] & mask).astype(int) << 12 - 6 * i
        for i, mask in enumerate((0x0F, 0x3F, 0x3F))
    )
    return starts[1:][
        (np.diff(starts) == 3)
        & is_letter[code_points[:-1]]
        & is_punctuation[code_points[1:]]
    ]


class _TokenizerBackend(NamedTuple):
    """A tokenizer's ``vocabulary``, its encode functions for full texts and chunks, and its text prefix (``lead``).

    ``wide_marks`` lists the 3-byte punctuation marks that it never merges with the preceding letter.
    """

    vocabulary: Iterable[str]
    encode_texts: Callable[[list[str]], Iterable[list[int]]]
    encode_parts: Callable[[list[str]], Iterable[list[int]]]
    wide_marks: Iterable[str]
    lead: bytes = b""


def _character_mapping(tokenizer: Tokenizer, normaliser: dict | None) -> dict[int, str]:
    """Map letters and the leading space to their pre-tokenized form. Empty unless preprocessing is per character."""

    def preprocess(text: str) -> str:
        normalised = tokenizer.normalizer.normalize_str(text) if normaliser else text
        return "\n".join(
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        )

    steps = normaliser.get("normalizers", [normaliser]) if normaliser else []
    matches_in_word = [
        f"{token.content.strip()}a".isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    is_per_char = all(step in _LETTERWISE_NORMALISERS for step in steps) and not any(
        matches_in_word
    )
    if (
        not is_per_char
        or tokenizer.pre_tokenizer is None
        or not (space := re.fullmatch("(.*)a", preprocess(" a")))
    ):
        return {}
    letter_matches = {
        ord(letter): re.fullmatch("a(.+)a", preprocess(f"a{letter}a"))
        for letter in _LETTERS
    }
    return {ord(" "): space[1]} | {
        code: match[1] for code, match in letter_matches.items() if match
    }


def _from_tokenizers(content: bytes) -> _TokenizerBackend:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    char_map = _character_mapping(tokenizer, json.loads(content)["normalizer"])
    tokenize = tokenizer.model.tokenize
    letters = "".join(map(chr, char_map)).strip()

    def encode_texts(texts: list[str]) -> Iterable[list[int]]:
        return (
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        )

    def encode_chunks(chunks: list[str]) -> Iterable[list[int]]:
        # The library's preprocessing costs three times as much as encoding, so bypass it for plain words.
        plain_mask = list(
            map(bool, map(re.compile(f" ?[{letters}]+").fullmatch, chunks))
        )
        fallback_ids = encode_texts(
            [
                chunk
                for chunk, is_plain in zip(chunks, plain_mask, strict=True)
                if not is_plain
            ]
        )
        for chunk, is_plain in zip(chunks, plain_mask, strict=True):
            yield (
                [token.id for token in tokenize(chunk.translate(char_map))]
                if is_plain
                else next(fallback_ids)
            )

    splitter = tokenizer.pre_tokenizer
    added = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    marks = {
        mark
        for mark in _wide_characters("P")
        if splitter and len(splitter.pre_tokenize_str(f"語{mark}")) == 2
    }
    return _TokenizerBackend(
        tokenizer.get_vocab(),
        encode_texts,
        encode_chunks if letters else encode_texts,
        marks - set(added),
    )


def _from_sentencepiece(content: bytes) -> _TokenizerBackend:
    processor = SentencePieceProcessor(model_proto=content)

    def encode_texts(texts: list[str]) -> list[list[int]]:
        return processor.encode(texts, num_threads=1)

    def encode_chunks(chunks: list[str]) -> list[list[int]]:
        # SentencePiece prepends a space to every input. Prefix a newline to absorb it, then strip the prefix ids.
        prefix_ids, *encoded = encode_texts(["\n" + chunk for chunk in ["", *chunks]])
        return [ids[len(prefix_ids) :] for ids in encoded]

    pieces = processor.id_to_piece(list(range(len(processor))))
    marks = set(_wide_characters("P")) - set(
        re.findall(r"(?<=\w)\W", "\n".join(pieces))
    )
    return _TokenizerBackend(pieces, encode_texts, encode_chunks, marks, lead=b" ")


class Encoder:
    """Per-worker tokenizer, loaded from a Hugging Face ``.json`` file or a SentencePiece ``.model`` file.

    Does not add BOS or EOS tokens, pad or truncate. Split points are first validated on probe texts.
    If splitting would change the token ids, the encoder falls back to encoding full texts.
    """

    def __init__(self, content: bytes, suffix: str):
        load_backend = _from_tokenizers if suffix == ".json" else _from_sentencepiece
        vocabulary, encode_texts, self._encode, wide_marks, self._lead = load_backend(
            content
        )
        self._boundaries = _candidate_split_points(vocabulary).ravel()
        self._is_wide_letter = _code_table(_wide_characters("Lo"))
        self._is_wide_mark = _code_table(wide_marks)
        self._forget()
        separators = " \n.,'|。，"
        probes = [
            f"w{end}{sep}{start}"
            for end in _PROBE_ENDS
            for sep in separators
            for start in _PROBE_STARTS
        ]
        if self.ids(pa.array(probes, pa.binary()))[0].tolist() != list(
            chain.from_iterable(encode_texts(probes))
        ):
            self._encode, self._lead, self._boundaries = (
                encode_texts,
                b"",
                np.zeros_like(self._boundaries),
            )
            self._is_wide_mark[:] = False
            self._forget()

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each binary text."""
        encodings, indices, chunk_offsets = self._encoded_parts(texts)
        return self._counts(encodings, indices, chunk_offsets)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all binary texts, and the token count of each text."""
        encodings, indices, offsets = self._encoded_parts(texts)
        return np.frombuffer(
            concat_texts(encodings.take(indices))[0], ID_TYPE
        ), self._counts(encodings, indices, offsets)

    @staticmethod
    def _counts(
        encodings: pa.Array, places: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        return (
            np.diff(
                sizes_to_offsets(pc.binary_length(encodings).to_numpy()[places])[
                    offsets
                ]
            )
            // ID_TYPE.itemsize
        )

    def _forget(self) -> None:
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def _encoded_parts(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the packed ids per distinct chunk, each chunk's dictionary index, and each text's chunk offset."""
        if self._lead:
            texts = pc.if_else(
                pc.equal(texts, b""),
                texts,
                pc.binary_join_element_wise(self._lead, texts, b""),
            )
        data, text_starts = concat_texts(texts)
        byte_values = np.frombuffer(data, np.uint8)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._boundaries.take(
            byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
        )
        after_non_ascii = np.flatnonzero(is_split[1:] & (byte_values >= 0x80)) + 1
        is_split[after_non_ascii] = ~_follows_wide_space(byte_values, after_non_ascii)
        is_split[
            _marks_after_letters(byte_values, self._is_wide_letter, self._is_wide_mark)
        ] = True
        is_split[text_starts] = True
        split_points = np.flatnonzero(is_split)
        chunks = binary_array(data, split_points).dictionary_encode()
        encodings = self._look_up(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        return (
            pa.array(encodings, pa.binary()),
            chunks.indices.to_numpy(),
            np.searchsorted(split_points, text_starts),
        )

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        encodings = list(map(self._known.get, chunks))
        for miss_indices in batched(
            [i for i, cached in enumerate(encodings) if cached is None], _PARTS_PER_CALL
        ):
            uncached = [chunks[i] for i in miss_indices]
            packed = [
                struct.pack(f"<{len(ids)}I", *ids)
                for ids in self._encode(list(map(bytes.decode, uncached)))
            ]
            for i, encoding in zip(miss_indices, packed, strict=True):
                encodings[i] = encoding
            cache_bytes = (
                self._known_bytes
                + sum(map(len, uncached + packed))
                + _BYTES_PER_ENTRY * len(miss_indices)
            )
            if cache_bytes < _MEMORY_BYTES:
                self._known.update(zip(uncached, packed, strict=True))
                self._known_bytes = cache_bytes
        return encodings


def distribute_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get their worker's shared encoder."""
    file = Path(path)
    if file.suffix not in (".json", ".model"):
        raise ValueError(
            f"{path} is neither a .json file of tokenizers nor a .model file of sentencepiece"
        )
    broadcast = spark.sparkContext.broadcast({"file": (file.read_bytes(), file.suffix)})

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so cache the encoder there.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(*broadcast.value["file"])
        return broadcast.value["encoder"]

    return get_encoder
