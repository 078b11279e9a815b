"""Encoding and decoding texts with reuse of content-defined chunks.

A rolling hash over the last characters cuts each text where its own
content says so, so equal passages of different documents are cut into
equal chunks.  A chunk is encoded once per Python worker and reused from a
bounded cache.  A cut may fall inside a word; the join is then repaired by
re-encoding what lies between the nearest white space on either side,
where no token can cross, so the joined ids agree exactly with those of
the whole text.  A text without white space is encoded whole.

Null texts count as empty: no ids, empty decoded text.  Rows are
independent: repeated ids give repeated rows.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import text_of

#: Characters that a cut depends on, and the mean length of chunks (a power of two).
WINDOW, MEAN_CHUNK = 16, 512
#: Entries at which a worker's caches start anew.
CHUNK_ENTRIES, UNIT_ENTRIES = 10_000, 200_000

#: Rows whose ids and decoded texts are held in memory together.
ROWS_AT_ONCE = 500

#: The units that the tokenizer encodes one by one, as its own split pattern finds them in lower-case Latin-1 text.
_LETTER, _NUMBER = "a-zªµºß-öø-ÿ", "0-9²³¹¼-¾"
UNIT = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_NUMBER}]|[^ \t\n\x0b\x0c\r{_LETTER}{_NUMBER}]+")
#: Rare white space, and anything that may start a special token's string.
_OTHER = re.compile("[\x1c-\x1f\x85\xa0]|<\\|")


def units(text: str) -> tuple[list[str], bool]:
    """Parts of a text that starts and ends at white space, and whether they are final units.

    The joined ids of the parts are those of the text.

    Latin-1 text is split like the tokenizer splits it, which makes for few
    different units.  Where normalisation could matter, in other scripts and
    around special strings, the units are what stands between spaces.
    """
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text.split(" "), False
    return (text.split(" "), False) if _OTHER.search(text) else (UNIT.findall(text.lower()), True)


def cut_points(text: str, window: int = WINDOW, mean: int = MEAN_CHUNK) -> list[int]:
    """Positions after which a chunk ends: where the hash of the last ``window`` characters is 0 modulo ``mean``."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if len(codes) <= window:
        return []
    # Windows of 2, 4, 8 ... characters are combined from two halves each.
    hashes, width, factor = codes * np.uint32(2654435761), 1, 0x9E3779B1
    while width < window:
        hashes = hashes[:-width] * np.uint32(factor) + hashes[width:]
        hashes ^= hashes >> np.uint32(15)
        width, factor = 2 * width, factor * factor % (1 << 32)
    return (np.flatnonzero((hashes & np.uint32(mean - 1)) == 0) + window).tolist()


class ReusingEncoder:
    """Ids (little-endian unsigned 32-bit) and decoded text of whole texts."""

    def __init__(self, tokenizer):
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer, self.model = tokenizer, tokenizer.model
        # The characters that stand for the bytes of each Latin-1 character in the vocabulary.
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.alphabet = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(256)}
        self.units: dict[str, tuple[bytes, str]] = {}
        self.chunks: dict[str, tuple[bytes, str]] = {}

    def _encode_units(self, text: str) -> tuple[bytes, str]:
        """Encodes a stretch that starts and ends at white space; each decoded token is followed by a space."""
        (parts, final), cache = units(text), self.units
        new = [u for u in set(parts) if u not in cache]
        if new:
            if len(cache) + len(new) > UNIT_ENTRIES:
                cache.clear()
                new = list(set(parts))
            if final:  # these need no normalising or splitting, only the merges
                ids = [[t.id for t in self.model.tokenize(u.translate(self.alphabet))] for u in new]
            else:
                ids = [e.ids for e in self.tokenizer.encode_batch(new, add_special_tokens=False)]
            decoded = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
            cache.update((u, (np.array(i, "<u4").tobytes(), t + " " if i else "")) for u, i, t in zip(new, ids, decoded))
        found = [cache[u] for u in parts]
        return b"".join([f[0] for f in found]), "".join([f[1] for f in found])

    def _encode_chunk(self, text: str) -> tuple[bytes, str]:
        found = self.chunks.get(text)
        if found is None:
            if len(self.chunks) >= CHUNK_ENTRIES:
                self.chunks.clear()
            found = self.chunks[text] = self._encode_units(text)
        return found

    def encode(self, text: str) -> tuple[bytes, str]:
        # The tokenizer reads any run of white space as one space.
        text = text.replace("\n", " ")
        parts, start = [], 0
        for cut in cut_points(text):
            if cut <= start:
                continue
            left = text.rfind(" ", start, cut)
            right = text.find(" ", cut)
            if right < 0:
                break
            if left >= start:
                parts.append(self._encode_chunk(text[start:left]))
                start = left + 1
            # The word that the cut broke, with all that precedes it since the last chunk.
            parts.append(self._encode_units(text[start:right]))
            start = right + 1
        parts.append(self._encode_units(text[start:]))
        return b"".join([p[0] for p in parts]), "".join([p[1] for p in parts])[:-1]


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, ids (binary, little-endian unsigned 32-bit) and decoded text of every whole text."""
    from tokenizers import Tokenizer

    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        encoder = ReusingEncoder(tokenizer)
        for texts in batches:
            for first in range(0, len(texts), ROWS_AT_ONCE):
                part = texts.iloc[first : first + ROWS_AT_ONCE]
                yield pd.DataFrame([encoder.encode(t) for t in part], columns=["ids", "decoded"])

    encoded = F.pandas_udf(encode, "ids binary, decoded string")
    return docs.select(F.col(id_col).alias("doc_id"), encoded(text_of(text_col)).alias("e")).select("doc_id", "e.ids", "e.decoded")
