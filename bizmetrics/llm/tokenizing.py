"""Fast token ids from a ``tokenizers`` file.

The library that the files belong to takes most of its time for rare words.
``tiktoken`` merges the same pairs several times faster, so ``Encoder`` hands
it the file's vocabulary for the two kinds of tokenizer it understands.  Texts
on which the two libraries could differ (special strings, unusual characters)
and all other tokenizers go through the first library.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Characters that both libraries class alike: ASCII, Latin, Greek and Cyrillic letters, common marks.
_UNUSUAL = re.compile("[^\t-\r -~¡-©«-±´¶-¸»¿-įı-ɀΑ-ΡΤ-Ωα-ωЀ-ҁҊ-ԯ‐-‧‰-‾₠-₿]")
#: The split pattern of byte-level BPE, and that of BPE over lower-cased words.
_BYTE_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_WORD_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|[^\s\w]+(?:_+[^\s\w]*)*|_+[^\s\w]*(?:_+[^\s\w]*)*")
#: Stands for the end of a word; such a character in a text sends it to the first library.
_END = "\0"


def _letter_bytes() -> dict[str, int]:
    """The byte for each letter of byte-level vocabularies.

    Printable bytes are their own letters, and the others follow from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class Encoder:
    """Ids of texts as ``tokenizers`` gives them, without added begin or end tokens.

    They come as little-endian unsigned 32-bit integers.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self.kind, self.merges = _kind(config), None
        if self.kind:
            letters, end = _letter_bytes(), config["model"].get("end_of_word_suffix") or "\n"
            ranks = {}
            for token, rank in config["model"]["vocab"].items():
                if token not in self.specials:
                    word = token.removesuffix(end)
                    ranks[bytes(map(letters.__getitem__, word)) + _END.encode() * (word != token)] = rank
            split = _BYTE_SPLIT if self.kind == "bytes" else f"[^{_END}]+{_END}"
            self.merges = tiktoken.Encoding(path, pat_str=split, mergeable_ranks=ranks, special_tokens={})

    def whole(self, text: str) -> np.ndarray:
        """Ids from the ``tokenizers`` library itself."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, "<u4")
        if not self.kind or _UNUSUAL.search(text) or any(s in text for s in self.specials):
            return self.whole(text)
        if self.kind == "words":
            text = _END.join([*_WORD_SPLIT.findall(unicodedata.normalize("NFC", text).lower()), ""])
        return np.array(self.merges.encode_ordinary(text), "<u4")


def _kind(config: dict) -> str | None:
    """``bytes`` or ``words`` if the file describes one of the two known kinds, else None."""
    steps = config.get("pre_tokenizer") or {}
    steps = steps.get("pretokenizers", [steps])
    model, last = config["model"], steps[-1]
    if model.get("type") != "BPE" or model.get("dropout") or last.get("type") != "ByteLevel" or last.get("add_prefix_space"):
        return None
    if len(steps) == 1 and last.get("use_regex") and not config.get("normalizer") and not model.get("end_of_word_suffix"):
        return "bytes"
    names = [x.get("type") for x in (config.get("normalizer") or {}).get("normalizers", [])]
    split = str((steps[0].get("pattern") or {}).get("Regex"))
    known = split == r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+" and steps[0].get("behavior") == "Removed"
    return "words" if len(steps) == 2 and known and names == ["NFC", "Replace", "Lowercase"] and model.get("end_of_word_suffix") else None


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each worker process and file."""
    return Encoder(path)
