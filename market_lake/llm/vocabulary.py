"""Byte-pair vocabularies and the tokens a word may end in."""

import json
from functools import cached_property


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabulary files:
    visible Latin-1 characters stand for themselves, the others take the code
    points from 256 on, in byte order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


LETTERS = byte_letters()
#: Latin-1 text of a word's bytes to its vocabulary spelling.
SPELL = dict(enumerate(LETTERS))


def spelled(word: str) -> str:
    """A word as the vocabulary writes it, one letter per UTF-8 byte."""
    return word.encode("utf-8", "replace").decode("latin-1").translate(SPELL)


class Vocabulary:
    """Merge rules of a byte-pair tokenizer file.

    Two facts about merging in rank order make words cheap to encode. Every
    leading part of an encoding is the encoding of the text it covers, and a
    row of tokens is an encoding exactly when each neighbouring pair is. So
    the last token of a prefix follows from the last tokens of shorter ones.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in [*self.ids.items(), *self.special.items()]}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b = self.ids[left], self.ids[right]
            self.rank[a, b] = rank
            self.parts[self.ids[left + right]] = (a, b, rank)
        self._fits: dict[tuple[int, int], bool] = {}

    def _crossed(self, a: int, b: int, until: float) -> bool:
        """Whether some merge joins the end of ``a`` to the start of ``b``
        before the merges that build both, and before rank ``until``."""
        ends, limit = [], until
        while True:
            ends.append((a, limit))
            if a not in self.parts:
                break
            _, a, limit = self.parts[a]
        limit = until
        while True:
            for end, before in ends:
                # Of equal ranks the leftmost merge comes first.
                if (rank := self.rank.get((end, b))) is not None and rank < before and rank <= limit and rank < until:
                    return True
            if b not in self.parts:
                return False
            b, _, limit = self.parts[b]

    def fits(self, a: int, b: int) -> bool:
        """Whether the text of two tokens is encoded as just these two."""
        known = self._fits.get((a, b))
        if known is None:
            known = self._fits[a, b] = not self._crossed(a, b, float("inf"))
        return known

    @cached_property
    def whole(self) -> dict[str, int]:
        """The vocabulary strings proven to encode as one token, by string."""
        alone: dict[int, bool] = {}
        for token in sorted(self.ids.values(), key=lambda t: self.parts[t][2] if t in self.parts else -1):
            a, b, rank = self.parts.get(token, (None, None, None))
            alone[token] = rank is None or alone[a] and alone[b] and not self._crossed(a, b, rank)
        return {s: i for s, i in self.ids.items() if alone[i]}

    @cached_property
    def inner(self) -> dict[str, int]:
        """Whole tokens that may stand before the end of a word."""
        return {s: i for s, i in self.whole.items() if not self.suffix or not s.endswith(self.suffix)}

    @cached_property
    def final(self) -> dict[str, int]:
        """Whole tokens that may end a word, without the end-of-word mark."""
        if not self.suffix:
            return self.whole
        return {s.removesuffix(self.suffix): i for s, i in self.whole.items() if s.endswith(self.suffix)}

    @cached_property
    def longest(self) -> int:
        return max(map(len, [*self.inner, *self.final]))

    def encode_words(self, words) -> dict[str, list[int]]:
        """Token ids of each distinct spelled word.

        The words in sorted order are the leaves of their trie, depth first:
        what a word shares with the one before is the path down to where they
        part. ``last`` and ``size`` hold, for each prefix on that path, the
        last token of its encoding and that token's length, so a shared prefix
        is encoded once.
        """
        inner, final, longest, fits, known = self.inner, self.final, self.longest, self.fits, self._fits
        if len(known) > 2_000_000:
            known.clear()
        last, size, path, out = [-1], [0], "", {}
        for word in sorted(words):
            end = len(word)
            shared, most = 0, min(len(path), end - 1)
            while shared < most and path[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :], size[shared + 1 :]
            for at in range(shared + 1, end + 1):
                tokens = inner if at < end else final
                # Only one start fits; it is most often that of the token before, now longer.
                for start in (at - 1 - size[at - 1], *range(at - 1, max(0, at - longest) - 1, -1)):
                    if (token := tokens.get(word[start:at])) is not None:
                        before = last[start]
                        if before < 0 or (ok := known.get((before, token))) or ok is None and fits(before, token):
                            break
                last.append(token)
                size.append(at - start)
            ids, at = [], end
            while at:
                ids.append(last[at])
                at -= size[at]
            ids.reverse()
            out[word] = ids
            path = word[: end - 1]
            if end:
                last.pop()
                size.pop()
        return out
