"""Word-wise use of the public tokenizer libraries inside tasks.

Encoding a corpus meets the same words again and again.  Where a tokenizer
treats the words of a text on their own, a dictionary of finished words stands
in for most calls of its library, with the same result.
"""

from __future__ import annotations

import os
import re
import unicodedata
from struct import pack

#: What a task's process has loaded and encoded last, for its later tasks.
_LOADED: dict[tuple, object] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default that in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_file(path: str) -> bytes:
    """A tokenizer file's content, which jobs send along to their tasks."""
    with open(path, "rb") as file:
        return file.read()


def loaded(key: tuple, make):
    """``make()``, kept in this process until another ``key`` comes."""
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = make()
    return _LOADED[key]


class WordIds(dict):
    """Bytes of a word's token ids, for tokenizers that drop white space.

    Such tokenizers give a text the ids of its blank-separated words one after
    the other.  ``ids_of`` encodes a whole text through the dictionary.
    """

    #: Separators for Python's split() that the tokenizers' \s doesn't match.
    _ODD_BLANKS = re.compile("[\x1c-\x1f]")
    #: Letters whose lower case depends on what is around them, or is longer.
    _ODD_LETTERS = re.compile("[\u03a3\u0130]")

    #: Marks that such tokenizers part from the letters before them, and keep together.
    _MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())

    def __init__(self, content: bytes, width: str, most: int = 400_000):
        from tokenizers import Tokenizer

        super().__init__()
        code = {"<u2": "H", "<u4": "I"}[width]
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(content)
        self._pack = lambda ids: pack(f"<{len(ids)}{code}", *ids)
        self._most = most
        # Byte-level models spell bytes that don't print as letters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self._spelling = dict(zip((b for b in range(256) if b not in shown), range(256, 512), strict=False))
        # The way by the model alone is open if it gives what the library gives.
        tried = ["Word", "naïveté,", "straße.)", "слово", "字", "it'%%"]
        self._direct = True
        self._direct = all(self._by_model(word) == self._encode([word])[0] for word in tried)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [self._pack(e.ids) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _by_model(self, word: str) -> bytes | None:
        """Ids of a word of letters and the marks behind it, sparing the library's other steps."""
        stem = word.rstrip(self._MARKS)
        if not stem.isalpha():
            return None
        marks = word[len(stem) :]
        plain = stem.isascii()
        if not plain and (not unicodedata.is_normalized("NFC", stem) or self._ODD_LETTERS.search(stem)):
            return None
        stem = stem.lower()
        if marks or stem != word:
            return self[stem] + self[marks] if marks else self[stem]
        spelled = stem if plain else stem.encode().decode("latin-1").translate(self._spelling)
        return self._pack([token.id for token in self._tokenizer.model.tokenize(spelled)])

    def __missing__(self, word: str) -> bytes:
        found = self._by_model(word) if self._direct else None
        if found is None:
            found = self._encode([word])[0]
        if len(self) >= self._most:
            # The words met first are the frequent ones.
            for late in [*self][self._most // 2 :]:
                del self[late]
        self[word] = found
        return found

    def ids_of(self, text: str) -> bytes:
        if self._ODD_BLANKS.search(text):
            return self._encode([text])[0]
        return b"".join(map(self.__getitem__, text.split()))


class PieceCounts(dict):
    """Number of tokens of each pre-token of a sentencepiece BPE model.

    A pre-token is a run of blanks with the word behind it, or what follows a
    line end.  No piece of the model spans two of them, so their counts add up.
    The dictionary has two tiers: ``frequent`` words, given at the start, stay;
    the rest are encoded when first met and dropped when there are too many.
    """

    _UNITS = re.compile("▁+[^▁\n]*|[^▁\n]+|\n")

    def __init__(self, content: bytes, frequent: dict[str, int] | None = None, most: int = 300_000):
        from sentencepiece import SentencePieceProcessor

        super().__init__(frequent or {})
        self._model = SentencePieceProcessor(model_proto=content)
        self._frequent, self._most = frequent or {}, most
        self._line_end = len(self._model.encode("\n"))

    def separable(self) -> bool:
        """Whether no piece crosses from one pre-token into the next."""
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        return not any(re.search("[^▁]▁|.\n|\n.", piece, re.S) for piece in pieces)

    @staticmethod
    def split(text: str) -> list[str]:
        """Pre-tokens of a text: words after one blank bare, parts after a line end with it.

        Texts with other blanks or null characters give theirs in full, behind a null character.
        """
        if "▁" in text:
            text = text.replace("▁", " ")
        parts = text.replace("\n", " \n")
        if not text or parts[0] == " " or "  " in parts or "\0" in parts:
            return [f"\0{unit}" for unit in PieceCounts._UNITS.findall("▁" * bool(text) + text.replace(" ", "▁"))]
        return parts.split(" ")

    def learn(self, texts: list[list[str]]) -> None:
        """Encode the unseen pre-tokens of split texts in one call."""
        if len(self) > self._most:
            self.clear()
            self.update(self._frequent)
        unseen = [*set().union(*texts).difference(self)]
        plain = [word for word in unseen if word and word[0] not in "\0\n"]
        self.update(zip(plain, map(len, self._model.encode(plain, num_threads=1)), strict=True))

    def __missing__(self, word: str) -> int:
        self[word] = found = self._count(word)
        return found

    def _count(self, word: str) -> int:
        size = lambda text: len(self._model.encode(text))
        if not word or word == "\0▁":  # a single blank; the library drops one before an empty text
            return 1
        if word[0] == "\n":
            return size(word) - 1
        if word[0] != "\0":
            return size(word)
        unit = word[1:]
        if unit[0] == "▁":  # the library itself puts the first blank
            return size(unit[1:].replace("▁", " "))
        return size("\n" + unit) - self._line_end if unit != "\n" else self._line_end - 1
