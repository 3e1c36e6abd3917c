"""Removal of passages that repeat across a corpus, found with Aho-Corasick automata.

A passage repeats where a window of consecutive words also starts earlier in the corpus. Texts are
dealt into blocks of some megabytes, and three rounds pass over them:

1. Every window has a marker phrase, the one with the smallest hash of those inside it, so equal
   windows have equal markers. Phrases that mark windows more than once in the corpus are confirmed.
2. Each block compiles an automaton from the confirmed phrases that occur in it and streams its
   documents through it. Only windows around an occurrence can repeat; their first documents are
   compared across blocks.
3. Each block drops the words of windows that start earlier, in another block or in itself.

Work and shuffled rows follow the amount of text: a phrase or window is sent once per block, however
often it occurs there, and no block sees the phrases of others.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geodensity.llm.common import block_count, block_of
from geodensity.llm.text import Words, covered, read_words, windows

WINDOW = 20
PHRASE = 8
BLOCK_BYTES = 4 << 20
_NO_ID = -(2**63)


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``size`` neighbours, by doubling the reach."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = pick(values[:-step], values[step:])
        reach += step
    return values


def marker_phrases(words: Words, hashes: np.ndarray, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each phrase that has the smallest hash in some window around it."""
    at, values = windows(words, hashes, phrase)
    whole = np.zeros(len(hashes), dtype=np.uint64)
    whole[at] = values
    full, _ = windows(words, hashes, window)
    if not len(full):
        return full, values[:0]
    per_window = window - phrase + 1
    least = np.zeros(len(hashes) + 2 * per_window, dtype=np.uint64)
    least[full + per_window - 1] = _sliding(whole, per_window, np.minimum)[full]
    marks = at[values == _sliding(least, per_window, np.maximum)[at]]
    return marks, whole[marks]


def _codes(hashes: np.ndarray) -> str:
    """Two characters for each word, of 64 kinds each: nodes of the automaton then have few children."""
    codes = np.empty((len(hashes), 2), dtype=np.uint8)
    codes[:, 0] = (hashes >> np.uint64(58)) + np.uint64(0x40)
    codes[:, 1] = ((hashes >> np.uint64(52)) & np.uint64(63)) + np.uint64(0x80)
    return codes.tobytes().decode("latin-1")


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, phrase: int = PHRASE, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``docs`` without words that lie in a window of words which starts earlier in the corpus.

    Earlier means a smaller id, or an earlier start in the same document; rows that share an id follow the
    order of their texts, and null ids come first. Windows are judged on the texts as given. The text
    becomes its kept words with one space between them, possibly none; a null text has no words. Columns
    ``n_words`` and ``n_removed`` are added, or replaced if they exist. Windows are compared by 64-bit
    hashes. ``id_col`` must be an integer column.
    """
    docs = docs.drop("n_words", "n_removed")
    names = docs.columns
    n_blocks = block_count(docs, text_col, block_bytes)
    id_number = F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID))
    blocks = docs.select(F.struct(*names).alias("row"), block_of(id_number, n_blocks).alias("block")).repartition("block").groupBy("block")

    def read(table: pa.Table) -> tuple[pa.Table, np.ndarray, Words]:
        """The block's documents by id, then text; nulls first."""
        rows = pa.Table.from_struct_array(table["row"]).rename_columns(names)
        keys = pa.table({"id": rows[id_col].cast(pa.int64()), "text": rows[text_col]})
        rows = rows.take(pc.sort_indices(keys, [("id", "ascending"), ("text", "ascending")], null_placement="at_start"))
        return rows, rows[id_col].cast(pa.int64()).fill_null(_NO_ID).to_numpy(), read_words(rows[text_col])

    def mark(table: pa.Table) -> pa.Table:
        _, _, words = read(table)
        at, values = marker_phrases(words, words.hashes(), window, phrase)
        values, first, times = np.unique(values, return_index=True, return_counts=True)
        place = (np.int64(table["block"][0].as_py()) << 32) | at[first]
        return pa.table({"phrase": values.view(np.int64), "place": place, "often": times > 1})

    marked = blocks.applyInArrow(mark, "phrase bigint, place bigint, often boolean")
    confirmed = (
        marked.withColumn("blocks", F.count("*").over(Window.partitionBy("phrase")))
        .filter("blocks > 1 or often")
        .select(F.shiftright("place", 32).cast("int").alias("block"), F.col("place").bitwiseAND(0xFFFFFFFF).alias("at"))
    )

    def locate(table: pa.Table, phrases: pa.Table) -> pa.Table:
        _, ids, words = read(table)
        hashes = words.hashes()
        at, values = windows(words, hashes, window)
        stream, automaton = _codes(hashes), ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for place in phrases["at"].to_pylist():
            automaton.add_word(stream[2 * place : 2 * (place + phrase)])
        automaton.make_automaton()
        found = np.fromiter((end for end, _ in automaton.iter(stream)) if len(phrases) else (), dtype=np.int64) // 2 - (phrase - 1)
        # A window that begins up to `reach` words before a phrase holds it.
        reach = window - phrase
        near = covered(found, reach + 1, len(hashes) + reach)[reach:][at]
        values, first = np.unique(values[near], return_index=True)
        return pa.table({"passage": values.view(np.int64), "id": ids[words.texts[at[near][first]]]})

    located = blocks.cogroup(confirmed.groupBy("block")).applyInArrow(locate, "passage bigint, id bigint")
    earlier = (
        located.withColumn("first_id", F.min("id").over(Window.partitionBy("passage")))
        .filter("first_id < id")
        .select(block_of(F.col("id"), n_blocks).alias("block"), "passage")
    )
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def strip(table: pa.Table, known: pa.Table) -> pa.Table:
        rows, _, words = read(table)
        at, values = windows(words, words.hashes(), window)
        order = np.argsort(values, kind="stable")
        values, known = values[order], np.append(np.sort(known["passage"].to_numpy().view(np.uint64)), np.uint64(0))
        again = (known[np.searchsorted(known[:-1], values)] == values) & (len(known) > 1)
        again[1:] |= values[1:] == values[:-1]
        removed = covered(at[order[again]], window, len(words.starts))
        rows = rows.set_column(names.index(text_col), text_col, _join_words(words, ~removed))
        return rows.append_column("n_words", pa.array(words.counts)).append_column("n_removed", pa.array(words.per_text(removed)))

    return blocks.cogroup(earlier.groupBy("block")).applyInArrow(strip, schema)


def _join_words(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words with one space between them."""
    starts, ends = words.starts[kept], words.ends[kept]
    steps = np.zeros(len(words.data) + 2, dtype=np.int8)
    steps[starts] += 1
    steps[ends + 1] -= 1
    data = words.data[np.cumsum(steps[:-2], dtype=np.int8) > 0] if len(words.data) else words.data
    after = np.cumsum(ends - starts + 1)
    data[after - 1] = 0x20
    sizes = np.concatenate([[0], np.cumsum(words.per_text(np.where(kept, words.ends - words.starts + 1, 0)))])
    # The space after a text's last word goes.
    last = sizes[1:][np.diff(sizes) > 0] - 1
    data = np.delete(data, last)
    offsets = sizes - np.concatenate([[0], np.cumsum(np.diff(sizes) > 0)])
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
