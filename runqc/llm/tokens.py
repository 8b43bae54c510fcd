"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

# Pieces whose ids a worker remembers, and the longest piece worth remembering.
CACHED_PIECES = 250_000
CACHED_LENGTH = 48

# White space as the byte-level splitter of the library knows it, and Latin letters.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_LATIN = "A-Za-z\\u00c0-\\u00d6\\u00d8-\\u00f6\\u00f8-\\u02af"

# Pieces at whose borders the byte-level splitter always cuts, so that their
# ids, side by side, are the ids of the text: a word before an ASCII character
# that is no letter, any other run without white space, and white space.
_PIECES = re.compile(
    f" ?[{_LATIN}]+(?=[\\x00-@\\[-`{{-\\x7f]|\\Z)| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_WORD = re.compile(f" ?[{_LATIN}]+")

# Byte-level vocabularies write printable bytes as themselves and the others,
# in ascending order, as the characters from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_SPACE_LETTER = chr(_BYTE_LETTERS[ord(" ")])


def tokenizer_json(path: str | None = None) -> str:
    """A tokenizer file's content; the default is byte_bpe_50k.json in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_bytes(content: str) -> list[bytes]:
    """The bytes that each id of a byte-level tokenizer file stands for."""
    letters = {chr(letter): byte for byte, letter in _BYTE_LETTERS.items()} | {chr(byte): byte for byte in _PRINTABLE}
    vocabulary = json.loads(content)["model"]["vocab"]
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        table[token_id] = bytes(map(letters.__getitem__, token))
    return table


def _cuts_at_pieces(spec: dict) -> bool:
    splitter = spec.get("pre_tokenizer") or {}
    plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex") and not splitter.get("add_prefix_space")
    # An added token is found whole if it begins like a run and has no white space.
    added = [token["content"] for token in spec.get("added_tokens") or []]
    whole = all(re.fullmatch(r"[!-/:-@]\S*", token) for token in added)
    return bool(plain) and whole and not spec.get("normalizer")


class _PieceIds(dict):
    """Ids of pieces, found by the tokenizer when first asked for."""

    def __init__(self, tokenizer: Tokenizer, merge_word: Callable[[str], list[int]] | None = None):
        self._tokenizer, self._model, self._merge_word = tokenizer, tokenizer.model, merge_word

    def __missing__(self, piece: str) -> bytes:
        if self._merge_word and _WORD.fullmatch(piece):
            ids = self._merge_word(piece)
        elif _WORD.fullmatch(piece):
            # A single word needs no splitting, which takes most of the time of ``encode``.
            plain = piece.isascii()
            letters = piece.replace(" ", _SPACE_LETTER) if plain else piece.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = [token.id for token in self._model.tokenize(letters)]
        else:
            ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < CACHED_PIECES and len(piece) <= CACHED_LENGTH:
            self[piece] = packed
        return packed


def _word_merger(content: str) -> Callable[[str], list[int]] | None:
    """The ids of a single word by ``tiktoken``, which merges by ascending id; None if the file's merges don't."""
    model = json.loads(content)["model"]
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
    merged = [model["vocab"]["".join(pair)] for pair in pairs]
    table = {token: token_id for token_id, token in enumerate(token_bytes(content)) if token}
    if merged != sorted(merged) or max(table[bytes([b])] for b in range(256)) > merged[0]:
        return None
    return tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=table, special_tokens={}).encode_ordinary


@lru_cache(maxsize=2)
def encoder(content: str, fast_words: bool = False) -> Callable[[str | None], bytes]:
    """A function from a text to its ids, as little-endian unsigned 32-bit integers.

    No special tokens are added; null counts as empty.  For byte-level
    tokenizers the ids of frequent pieces are remembered, also by later tasks of
    the same worker.  ``fast_words`` leaves single words to the ``tiktoken``
    library where its ids are the same.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(content)

    def encode_whole(text: str | None) -> bytes:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    if not _cuts_at_pieces(json.loads(content)):
        return encode_whole
    known = _PieceIds(tokenizer, _word_merger(content) if fast_words else None)
    return lambda text: b"".join(map(known.__getitem__, _PIECES.findall(text or "")))
