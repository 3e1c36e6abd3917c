"""Scores of texts that need a value for each of a text's keys, such as its words or byte contexts.

A table of such values grows with the corpus, so it is never sent whole to a task. Texts are dealt into blocks,
and each block gets the values of the keys that occur in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geodensity.llm.common import block_count
from geodensity.llm.text import small_batches

BLOCK_BYTES = 32 << 20
_READ_BYTES = 4 << 20


class Lookup:
    """Values by 64-bit key; a hash table finds most keys at once, a binary search finds the rest."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        bits = max(8, int(4 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        # One slot for each hash; later keys overwrite earlier ones.
        self.slot_keys, self.slot_values = np.zeros(1 << bits, dtype=np.uint64), np.zeros(1 << bits)
        slots = self._slot(self.keys)
        self.slot_keys[slots], self.slot_values[slots] = self.keys, self.values

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key; 0 for keys without one."""
        slots = self._slot(keys)
        found = self.slot_values[slots]
        rest = np.flatnonzero(self.slot_keys[slots] != keys)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys[rest]), len(self.keys) - 1)
            found[rest] = np.where(self.keys[at] == keys[rest], self.values[at], 0)
        return found


@dataclass
class KeyedModel:
    """A way to score texts by their keys.

    ``keys`` lists the keys of some texts, repeats included; ``values`` has one row (``key``, ``value``) for each
    known key; ``score`` gives, from texts and the values of their keys, one array for each of ``columns``.
    """

    keys: Callable[[pa.Array], np.ndarray]
    values: DataFrame
    score: Callable[[pa.Array, Lookup], Sequence[np.ndarray]]
    columns: dict[str, T.DataType]


def distinct_keys(keys: Iterable[np.ndarray]) -> np.ndarray:
    """All different keys of several arrays, in order."""

    def distinct(some: np.ndarray) -> np.ndarray:
        some = np.sort(some)
        return some[np.append(True, some[1:] != some[:-1])] if len(some) else some

    return distinct(np.concatenate([np.zeros(0, dtype=np.uint64), *[distinct(some) for some in keys]]))


def with_scores(docs: DataFrame, models: Sequence[KeyedModel], id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the columns of all ``models``; columns of the same names are replaced.

    Every row is kept, repeated rows and null ids included. An empty table gives an empty table.
    """
    added = {name: kind for model in models for name, kind in model.columns.items()}
    docs = docs.drop(*added)
    names = docs.columns
    # Tasks get the functions alone: tables can't travel to them.
    keys_of, scorers = [m.keys for m in models], [(m.score, list(m.columns.items())) for m in models]
    n_blocks = block_count(docs, text_col, block_bytes)
    block = F.pmod(F.xxhash64(id_col, text_col), F.lit(n_blocks)).cast("int")
    blocks = docs.select(F.struct(*names).alias("row"), block.alias("block")).repartition("block").groupBy("block")

    def slices(table: pa.Table) -> list[pa.Array]:
        texts = pa.Table.from_struct_array(table["row"]).rename_columns(names).select([text_col])
        return [part.column(0) for part in small_batches(texts.to_batches(), lambda b: b.column(0), _READ_BYTES)]

    def occurring(table: pa.Table) -> pa.Table:
        found = [distinct_keys(keys(texts) for texts in slices(table)) for keys in keys_of]
        which = np.repeat(np.arange(len(found), dtype=np.int8), [len(keys) for keys in found])
        number = np.full(len(which), table["block"][0].as_py(), dtype=np.int32)
        return pa.table({"model": which, "key": np.concatenate(found).view(np.int64), "block": number})

    values = reduce(DataFrame.unionByName, [m.values.select(F.lit(i).cast("tinyint").alias("model"), "key", F.col("value").cast("double")) for i, m in enumerate(models)])
    known = blocks.applyInArrow(occurring, "model tinyint, key bigint, block int").join(values, ["model", "key"])

    def score(table: pa.Table, known: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(table["row"]).rename_columns(names)
        which, keys, values = (known[c].to_numpy() for c in ("model", "key", "value"))
        for i, (scorer, columns) in enumerate(scorers):
            lookup = Lookup(keys[which == i].view(np.uint64), values[which == i])
            parts = [scorer(texts, lookup) for texts in slices(table)]
            for (name, kind), column in zip(columns, zip(*parts)):
                rows = rows.append_column(name, pa.array(np.concatenate(column), pa.int64() if kind == T.LongType() else pa.float64()))
        return rows

    schema = T.StructType([*docs.schema.fields, *[T.StructField(name, kind) for name, kind in added.items()]])
    return blocks.cogroup(known.groupBy("block")).applyInArrow(score, schema)
