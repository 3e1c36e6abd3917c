"""Short licence notices in texts, also with a few typing errors.

A notice with at most k wrong characters, cut into k + 1 pieces, keeps one piece unharmed. So exact
searches for the pieces find every candidate, and only these are compared with bounded errors.
Texts are compared by their words: lower case, one space apart, without punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geodensity.llm.text import LETTER_WORD, read_words, small_batches


@dataclass(frozen=True)
class Notice:
    """``words`` may hold up to ``errors`` wrong, missing or added characters; the ``number`` after them is exact."""

    label: str
    words: str
    errors: int
    number: str = ""

    @property
    def whole(self) -> bytes:
        return f"{self.words} {self.number}".strip().encode()

    def pieces(self) -> list[tuple[int, bytes]]:
        """Offset and text of each piece to search for."""
        cuts = [i * len(self.words) // (self.errors + 1) for i in range(self.errors + 2)]
        return [(i, self.words[i:j].encode()) for i, j in zip(cuts, cuts[1:], strict=False)]

    def pattern(self) -> regex.Pattern:
        """Whole words, as few errors as possible."""
        number = f" {self.number}" if self.number else ""
        return regex.compile(rf"(?e)(?<![^ ])(?:{self.words}){{e<={self.errors}}}{number}(?![^ ])".encode())


NOTICES = (
    Notice("mit", "under the mit license", 2),
    Notice("apache-2", "apache license version", 2, "2"),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("gpl-3", "gnu general public license version", 3, "3"),
    # Other wordings and licences. Short names must be exact, since one letter makes them another word.
    *[Notice("mit", words, 0) for words in ("mit license", "mit licence")],
    *[Notice("apache-2", words, 0, "2") for words in ("apache license", "apache licence", "apache", "apache license v")],
    Notice("apache-2", "apache license", 0, "v2"),
    Notice("gpl-2", "gnu general public license version", 3, "2"),
    *[Notice(f"gpl-{n}", words, 0, f"{v}{n}") for n in "23" for words in ("gpl", "gnu general public license") for v in ("", "v")],
    *[Notice(f"gpl-{n}", f"gplv{n}", 0) for n in "23"],
    *[Notice(f"lgpl-{n}", "gnu lesser general public license version", 3, n.replace(".", " ")) for n in ("2.1", "3")],
    Notice("lgpl-2", "gnu library general public license version", 3, "2"),
    *[Notice(f"lgpl-{n}", words, 0, v + n.replace(".", " ")) for n in ("2.1", "3") for words in ("lgpl", "gnu lesser general public license") for v in ("", "v")],
    *[Notice(f"lgpl-{n}", "lgplv" + n.replace(".", " "), 0) for n in ("2.1", "3")],
    Notice("agpl-3", "gnu affero general public license version", 3, "3"),
    *[Notice("agpl-3", words, 0) for words in ("agpl 3", "agpl v3", "agplv3")],
    *[Notice(f"bsd-{n}", words, 0) for n in "23" for words in (f"bsd {n} clause", f"{n} clause bsd")],
    *[Notice("bsd", words, 0) for words in ("bsd license", "bsd licence")],
    Notice("mpl-2", "mozilla public license version", 3, "2"),
    *[Notice("mpl-2", words, 0) for words in ("mozilla public license 2", "mozilla public license v 2", "mpl 2")],
    *[Notice("isc", words, 0) for words in ("isc license", "isc licence")],
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
    Notice("cc0", "cc0", 0),
)

_MATCH = T.StructType(
    [T.StructField("label", T.StringType()), T.StructField("first_word", T.LongType()), T.StructField("errors", T.LongType()), T.StructField("found", T.StringType())]
)


def find_notice(text: bytes, notice: Notice, pattern: regex.Pattern) -> list[tuple[int, int, int]]:
    """Start, end and errors of each occurrence in a text of words one space apart."""
    whole, reach, found = notice.whole, notice.errors, {}
    for offset, piece in notice.pieces():
        at = text.find(piece)
        while at >= 0:
            start = at - offset
            end = start + len(whole)
            if start >= 0 and text[start:end] == whole and text[start - 1 : start] in (b"", b" ") and text[end : end + 1] in (b"", b" "):
                found[start] = (end, 0)
            elif reach:
                near = pattern.search(text, max(0, start - reach), min(len(text), end + reach + 1))
                if near:
                    found.setdefault(near.start(), (near.end(), sum(near.fuzzy_counts)))
            at = text.find(piece, at + 1)
    out: list[tuple[int, int, int]] = []
    exact = [(s, e) for s, (e, errors) in found.items() if not errors]
    for start, (end, errors) in sorted(found.items(), key=lambda x: (x[1][1], x[0])):
        # An inexact match that overlaps a better one is the same place.
        if (start, end) in exact or all(end <= s or e <= start for s, e, _ in out):
            out.append((start, end, errors))
    return sorted(out)


def find_all(text: bytes, patterns: list[tuple[Notice, regex.Pattern]]) -> list[tuple[Notice, int, int, int]]:
    """Occurrences of all notices; of those with one label that overlap, the notice listed first counts."""
    out: list[tuple[Notice, int, int, int]] = []
    for notice, pattern in patterns:
        earlier = [(s, e) for n, s, e, _ in out if n.label == notice.label]
        out += [(notice, *place) for place in find_notice(text, notice, pattern) if all(place[1] <= s or e <= place[0] for s, e in earlier)]
    return out


def find_licenses(docs: DataFrame, text_col: str = "text", notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Each document as ``row`` with ``n_words`` and ``matches``: label, first word, errors and the words found.

    Null and empty texts have no words and no matches. A notice is found wherever its words stand together,
    also across lines; occurrences with errors are reported where no better one overlaps.
    """
    at = docs.columns.index(text_col)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [(n, n.pattern()) for n in notices]
        for batch in small_batches(batches, lambda b: b.column("row").field(at)):
            words = read_words(batch.column("row").field(at), LETTER_WORD, lower=True)
            joined, starts, ends = words.spaced()
            matches = []
            for i, j in zip(words.first[:-1], words.first[1:], strict=True):
                text = joined[starts[i] : ends[j - 1]] if j > i else b""
                matches.append(
                    [
                        {"label": n.label, "first_word": text.count(b" ", 0, s), "errors": errors, "found": text[s:e].decode("utf-8", "replace")}
                        for n, s, e, errors in find_all(text, patterns)
                    ]
                )
            kind = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("errors", pa.int64()), ("found", pa.string())]))
            columns = [batch.column("row"), pa.array(np.asarray(words.counts), pa.int64()), pa.array(matches, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "n_words", "matches"])

    fields = [T.StructField("row", docs.schema), T.StructField("n_words", T.LongType()), T.StructField("matches", T.ArrayType(_MATCH))]
    return docs.select(F.struct(*docs.columns).alias("row")).mapInArrow(search, T.StructType(fields))
