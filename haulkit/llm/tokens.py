"""Token ids of whole texts, with each distinct word tokenised once.

For tokenisers that drop white space, the ids of a text are those of the
pieces between white space, one after the other. Pieces are told apart by hash
and looked up; only new ones are tokenised, many at a time. Words of a BPE model
with word ends go through a faster BPE with the same merges: the word end is a
byte of its own there, whose merges come first. All else, such as unusual
scripts and special tokens, goes through the tokeniser itself.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from haulkit.llm.words import SPACED, words_of_texts

WORD_END = b"\0"
#: Words whose lower case or pieces the faster way might get wrong. Up to U+024F,
#: lower case doesn't depend on what stands beside a letter.
UNUSUAL = regex.compile("[\0\x1c-\x1f\x85\xa0İ\u0250-\U0010ffff]|<\\|")
#: Words remembered during a task, about 50 MB.
MOST_WORDS = 200_000


def _byte_of_letter() -> dict[str, int]:
    """The printable letter that byte-level BPE files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordTokenizer:
    """Tokenises words with a ``tokenizers`` file whose ids don't depend on white space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            text = f.read()
        self.whole = Tokenizer.from_str(text)
        spec = json.loads(text)
        self.fast, model = None, spec["model"]
        parts = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        steps = [x["type"] for x in (spec.get("normalizer") or {}).get("normalizers", [])]
        if model.get("end_of_word_suffix") == "</w>" and parts[0].get("invert") and steps == ["NFC", "Replace", "Lowercase"]:
            self.split = regex.compile(parts[0]["pattern"]["Regex"])
            self._mirror(model)
        elif self.whole.encode("a b", add_special_tokens=False).ids != self._slow("a") + self._slow("b"):
            raise ValueError(f"the ids of {path} depend on white space")
        self.forget()

    def _mirror(self, model: dict) -> None:
        byte = _byte_of_letter()

        def raw(token: str) -> bytes:
            end = token.endswith("</w>") and token != "</w>"
            return bytes(byte[c] for c in (token[:-4] if end else token)) + WORD_END * end

        order = [bytes([b]) for b in range(256)] + [bytes([b]) + WORD_END for b in range(256)]
        order += [raw(a) + raw(b) for a, b in (m if isinstance(m, list) else m.split(" ") for m in model["merges"])]
        ranks: dict[bytes, int] = {}
        for token in order:
            ranks.setdefault(token, len(ranks))
        ids = {raw(t): i for t, i in model["vocab"].items() if all(c in byte for c in t.removesuffix("</w>"))}
        self.ids = np.array([ids.get(token, 0) for token in ranks], np.uint32)
        self.line = ranks[b"\n"]
        self.fast = tiktoken.Encoding("words", pat_str="[^\0\n]+\0|\n", mergeable_ranks=ranks, special_tokens={})

    def _slow(self, word: str) -> list[int]:
        return self.whole.encode(word, add_special_tokens=False).ids

    def words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words without white space, and how many each has."""
        text = b"\n".join(words).decode() + "\n"
        if not self.fast or UNUSUAL.search(text):
            plain = [self.fast is not None and not UNUSUAL.search(w) for w in text.split("\n")[:-1]]
            some = self.words([w for w, ok in zip(words, plain) if ok]) if any(plain) else (np.empty(0, np.uint32), [])
            some = iter(np.split(some[0], np.cumsum(some[1])))
            own = [next(some) if ok else np.array(self._slow(w.decode()), np.uint32) for w, ok in zip(words, plain)]
            return np.concatenate(own), np.array([len(x) for x in own])
        text = self.split.sub("\\g<0>\0", unicodedata.normalize("NFC", text).lower())
        ranks = np.array(self.fast.encode_ordinary(text))
        ends = np.flatnonzero(ranks == self.line)
        return self.ids[np.delete(ranks, ends)], np.diff(ends, prepend=-1) - 1

    def forget(self) -> None:
        self.places: dict[int, int] = {}
        self.flat, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of joined texts and the n + 1 offsets of each text's ids."""
        starts, ends = SPACED.edges(data, offsets)
        hashes = SPACED.hashes(data, starts, ends)
        distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.places) + len(distinct) > MOST_WORDS:
            self.forget()
        new = [i for i, name in enumerate(distinct.tolist()) if name not in self.places]
        if new:
            text = data.tobytes()
            ids, counts = self.words([text[a:b] for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist())])
            self.places.update(zip(distinct[new].tolist(), range(len(self.places), len(self.places) + len(new))))
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(counts))
            self.flat = np.append(self.flat, ids)
        places = np.array([self.places[name] for name in distinct.tolist()], np.int64)[which]
        first = self.ends[places]
        counts = self.ends[places + 1] - first
        before = np.append(0, np.cumsum(counts))
        ids = self.flat[np.repeat(first - before[:-1], counts) + np.arange(before[-1])]
        return ids, before[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def tokenizer(path: str) -> WordTokenizer:
    """The tokeniser of a file, kept for the next task of this Python process. Tasks ``forget`` its words at their end."""
    return WordTokenizer(path)
