"""Reading map-data files in the compressed block format (``.osm.pbf``) with Spark.

The file is a sequence of blobs, each announced by a length-prefixed
header; the first is a file header, the rest hold up to a few thousand
elements each, zlib-compressed. :class:`PbfDataSource` is a Python data
source:

* ``partitions()`` runs on the Spark driver and reads *only* the blob headers,
  seeking past each blob, to list ``(file, offset, length)`` ranges;
* ``read()`` runs on executors, one range of about ``BYTES_PER_TASK`` per task,
  and decompresses and decodes its blocks. Blocks without elements
  of the wanted kind are passed over. Packed numeric fields (dense node ids, coordinates,
  way references) are decoded with vectorised numpy varint arithmetic, and
  each block goes to Spark as one Arrow batch.

Nodes may come as dense groups or as plain records; both give the same rows.

Each element kind has its own declared schema (option ``kind``: ``node``,
``way`` or ``relation``). Coordinates are ``lat_offset + granularity · n``
nanodegrees and timestamps ``date_granularity · n`` milliseconds, as the
format defines. A negative user id, the format's stand-in for an unknown
account, is returned as null.
"""

from __future__ import annotations

import datetime as dt
import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from geodensity.sources.files import filesystem

SCHEMAS = {
    "node": "id bigint, version int, ts timestamp, uid bigint, lon double, lat double, tags map<string,string>",
    "way": "id bigint, version int, ts timestamp, uid bigint, refs array<bigint>, tags map<string,string>",
    "relation": (
        "id bigint, version int, ts timestamp, uid bigint, "
        "members array<struct<type:string,ref:bigint,role:string>>, tags map<string,string>"
    ),
}
_TAGS = pa.map_(pa.string(), pa.string())
_COMMON = [("id", pa.int64()), ("version", pa.int32()), ("ts", pa.timestamp("us", tz="UTC")), ("uid", pa.int64())]
ARROW_SCHEMAS = {
    "node": pa.schema([*_COMMON, ("lon", pa.float64()), ("lat", pa.float64()), ("tags", _TAGS)]),
    "way": pa.schema([*_COMMON, ("refs", pa.list_(pa.int64())), ("tags", _TAGS)]),
    "relation": pa.schema([*_COMMON, ("members", pa.list_(pa.struct([("type", pa.string()), ("ref", pa.int64()), ("role", pa.string())]))), ("tags", _TAGS)]),
}
BYTES_PER_TASK = 2 << 20
_SHORT_FIELD = 200
# Field numbers of the elements in a group.
_GROUP_FIELDS = {"node": (1, 2), "way": (3,), "relation": (4,)}
MEMBER_TYPES = ("node", "way", "relation")
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


# --- protobuf wire format ----------------------------------------------------------


def read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = shift = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return result, pos
        shift += 7


def fields(buf: bytes) -> Iterator[tuple[int, int, object]]:
    """(field number, wire type, value) of a message; length-delimited values are bytes."""
    pos, end = 0, len(buf)
    while pos < end:
        key, pos = read_varint(buf, pos)
        no, wt = key >> 3, key & 7
        if wt == 0:
            v, pos = read_varint(buf, pos)
        elif wt == 2:
            n, pos = read_varint(buf, pos)
            v = buf[pos : pos + n]
            pos += n
        elif wt == 1:
            v = buf[pos : pos + 8]
            pos += 8
        elif wt == 5:
            v = buf[pos : pos + 4]
            pos += 4
        else:
            raise ValueError(f"unsupported wire type {wt}")
        yield no, wt, v


def packed_varints(buf: bytes) -> np.ndarray:
    """All varints of a packed field as uint64, decoded without a Python loop."""
    a = np.frombuffer(buf, dtype=np.uint8)
    if a.size == 0:
        return np.zeros(0, dtype=np.uint64)
    ends = np.flatnonzero(a < 0x80)
    starts = np.concatenate(([0], ends[:-1] + 1))
    lengths = ends - starts + 1
    group = np.repeat(np.arange(ends.size), lengths)
    shift = ((np.arange(a.size) - starts[group]) * 7).astype(np.uint64)
    contrib = (a & 0x7F).astype(np.uint64) << shift
    return np.add.reduceat(contrib, starts)


def varint_list(buf: bytes) -> list[int]:
    """:func:`packed_varints` as Python numbers; short fields, as most elements have, are read faster one by one."""
    if len(buf) > _SHORT_FIELD:
        return packed_varints(buf).tolist()
    out, pos = [], 0
    while pos < len(buf):
        v, pos = read_varint(buf, pos)
        out.append(v)
    return out


def unzigzag(v: np.ndarray) -> np.ndarray:
    v = v.astype(np.uint64)
    return ((v >> np.uint64(1)).astype(np.int64)) ^ (-(v & np.uint64(1)).astype(np.int64))


def signed(v: int, bits: int = 64) -> int:
    """Two's-complement value of a varint read as an unsigned integer."""
    v &= (1 << bits) - 1
    return v - (1 << bits) if v >= 1 << (bits - 1) else v


# --- blocks -------------------------------------------------------------------------


def blob_ranges(stream) -> list[tuple[str, int, int]]:
    """(type, offset, length) of every blob in an open binary file, reading headers only."""
    out, pos = [], 0
    while True:
        head = stream.read(4)
        if len(head) < 4:
            return out
        (hlen,) = struct.unpack(">I", head)
        header = stream.read(hlen)
        kind, size = "", 0
        for no, _, v in fields(header):
            if no == 1:
                kind = v.decode()
            elif no == 3:
                size = v
        start = pos + 4 + hlen
        out.append((kind, start, size))
        stream.seek(start + size)
        pos = start + size


def blob_data(blob: bytes) -> bytes:
    raw = zdata = None
    for no, _, v in fields(blob):
        if no == 1:
            raw = v
        elif no == 3:
            zdata = v
    if raw is not None:
        return raw
    if zdata is not None:
        return zlib.decompress(zdata)
    raise ValueError("blob has no supported payload")


def _tags(keys, vals, strings) -> list[tuple[str, str]]:
    return list({strings[k]: strings[v] for k, v in zip(keys, vals)}.items())


def _info(buf: bytes, date_gran: int) -> tuple:
    version = ts = uid = None
    for no, _, v in fields(buf):
        if no == 1:
            version = v
        elif no == 2:
            ts = _EPOCH + dt.timedelta(milliseconds=signed(v) * date_gran)
        elif no == 4:
            uid = signed(v, 32)
    return version, ts, (uid if uid is not None and uid >= 0 else None)


def _batch(columns, kind: str) -> pa.RecordBatch:
    schema = ARROW_SCHEMAS[kind]
    arrays = [
        column.cast(field.type) if isinstance(column, pa.Array) else pa.array(column, field.type) for column, field in zip(columns, schema)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def decode_block(data: bytes, kind: str) -> Iterator[pa.RecordBatch]:
    """The elements of one kind in a decompressed data block."""
    table = b""
    groups: list[bytes] = []
    gran, lat_off, lon_off, date_gran = 100, 0, 0, 1000
    for no, _, v in fields(data):
        if no == 1:
            table = v
        elif no == 2:
            groups.append(v)
        elif no == 17:
            gran = v
        elif no == 18:
            date_gran = v
        elif no == 19:
            lat_off = signed(v)
        elif no == 20:
            lon_off = signed(v)
    elements = [(no, v) for g in groups for no, _, v in fields(g) if no in _GROUP_FIELDS[kind]]
    strings = [s.decode("utf-8") for n, _, s in fields(table) if n == 1] if elements else []
    rows: list[tuple] = []
    for no, v in elements:
        if no == 1:
            rows.append(_plain_node(v, strings, gran, lat_off, lon_off, date_gran))
        elif no == 2:
            yield from _dense_nodes(v, strings, gran, lat_off, lon_off, date_gran)
        elif no == 3:
            rows.append(_way(v, strings, date_gran))
        else:
            rows.append(_relation(v, strings, date_gran))
    if rows:
        yield _batch(zip(*rows), kind)


def _degrees(n, offset: int, gran: int):
    return (offset + gran * n) / 1e9


def _plain_node(buf, strings, gran, lat_off, lon_off, date_gran) -> tuple:
    nid, lat, lon, keys, vals, info = 0, 0, 0, [], [], (None, None, None)
    for no, _, v in fields(buf):
        if no == 1:
            nid = _unzigzag_one(v)
        elif no == 2:
            keys = varint_list(v)
        elif no == 3:
            vals = varint_list(v)
        elif no == 4:
            info = _info(v, date_gran)
        elif no == 8:
            lat = _unzigzag_one(v)
        elif no == 9:
            lon = _unzigzag_one(v)
    return (nid, *info, _degrees(lon, lon_off, gran), _degrees(lat, lat_off, gran), _tags(keys, vals, strings))


def _unzigzag_one(v: int) -> int:
    return (v >> 1) ^ -(v & 1)


def _dense_nodes(buf, strings, gran, lat_off, lon_off, date_gran) -> Iterator[pa.RecordBatch]:
    ids = lats = lons = kv = None
    versions = tss = uids = None
    for no, _, v in fields(buf):
        if no == 1:
            ids = np.cumsum(unzigzag(packed_varints(v)))
        elif no == 8:
            lats = np.cumsum(unzigzag(packed_varints(v)))
        elif no == 9:
            lons = np.cumsum(unzigzag(packed_varints(v)))
        elif no == 10:
            kv = packed_varints(v).tolist()
        elif no == 5:
            for n2, _, v2 in fields(v):
                if n2 == 1:
                    versions = packed_varints(v2).astype(np.int64)
                elif n2 == 2:
                    tss = np.cumsum(unzigzag(packed_varints(v2)))
                elif n2 == 4:
                    uids = np.cumsum(unzigzag(packed_varints(v2)))
    if ids is None or not ids.size:
        return
    n = ids.size
    lat, lon = _degrees(lats, lat_off, gran), _degrees(lons, lon_off, gran)
    tags: list = [()] * n
    if kv:
        i, k = 0, 0
        while k < len(kv) and i < n:
            if kv[k] == 0:
                i += 1
                k += 1
                continue
            end = k
            while end < len(kv) and kv[end]:
                end += 2
            tags[i] = _tags(kv[k:end:2], kv[k + 1 : end : 2], strings)
            k = end
    absent = [None] * n
    times = absent if tss is None else pa.array(tss * (date_gran * 1000))
    users = absent if uids is None else pa.array(uids, mask=uids < 0)
    yield _batch((ids, absent if versions is None else versions, times, users, lon, lat, tags), "node")


def _way(buf, strings, date_gran) -> tuple:
    wid, keys, vals, refs, info = 0, [], [], [], (None, None, None)
    for no, _, v in fields(buf):
        if no == 1:
            wid = signed(v)
        elif no == 2:
            keys = varint_list(v)
        elif no == 3:
            vals = varint_list(v)
        elif no == 4:
            info = _info(v, date_gran)
        elif no == 8:
            refs = list(accumulate(map(_unzigzag_one, varint_list(v))))
    return (wid, info[0], info[1], info[2], refs, _tags(keys, vals, strings))


def _relation(buf, strings, date_gran) -> tuple:
    rid, keys, vals, roles, mems, types, info = 0, [], [], [], [], [], (None, None, None)
    for no, _, v in fields(buf):
        if no == 1:
            rid = signed(v)
        elif no == 2:
            keys = varint_list(v)
        elif no == 3:
            vals = varint_list(v)
        elif no == 4:
            info = _info(v, date_gran)
        elif no == 8:
            roles = varint_list(v)
        elif no == 9:
            mems = list(accumulate(map(_unzigzag_one, varint_list(v))))
        elif no == 10:
            types = varint_list(v)
    members = [
        {"type": MEMBER_TYPES[t], "ref": int(m), "role": strings[r]} for t, m, r in zip(types, mems, roles)
    ]
    return (rid, info[0], info[1], info[2], members, _tags(keys, vals, strings))


# --- data source ------------------------------------------------------------------


def _open(path: str):
    files, inner = filesystem(path)
    return files.open_input_file(inner)


def _list_files(path: str) -> list[str]:
    files, inner = filesystem(path)
    if files.get_file_info(inner).type != fs.FileType.Directory:
        return [path]
    found = files.get_file_info(fs.FileSelector(inner, recursive=True))
    names = sorted(f.path for f in found if f.type == fs.FileType.File and f.path.endswith(".pbf"))
    return [path.rstrip("/") + name[len(inner.rstrip("/")) :] for name in names]


class BlockRange(InputPartition):
    def __init__(self, path: str, blobs: list[tuple[int, int]]):
        self.path = path
        self.blobs = blobs


class PbfReader(DataSourceReader):
    def __init__(self, options: dict):
        self.paths = [p for p in options["path"].split(",") if p]
        self.kind = options.get("kind", "node")
        self.blocks_per_task = int(options.get("blockspertask", 0))

    def partitions(self):
        parts = []
        for root in self.paths:
            for path in _list_files(root):
                with _open(path) as f:
                    data = [(o, n) for kind, o, n in blob_ranges(f) if kind == "OSMData"]
                parts += [BlockRange(path, blobs) for blobs in self._ranges(data)]
        return parts

    def _ranges(self, blobs: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
        """Consecutive blobs for one task each: a fixed number of them, or as many as start within ``BYTES_PER_TASK``."""
        ranges, start = [], 0
        for blob in blobs:
            full = len(ranges[-1]) >= self.blocks_per_task if ranges and self.blocks_per_task else blob[0] - start >= BYTES_PER_TASK
            if not ranges or full:
                ranges.append([])
                start = blob[0]
            ranges[-1].append(blob)
        return ranges

    def read(self, partition: BlockRange):
        with _open(partition.path) as f:
            for offset, length in partition.blobs:
                f.seek(offset)
                yield from decode_block(blob_data(f.read(length)), self.kind)


class PbfDataSource(DataSource):
    """``spark.read.format("osmpbf").option("kind", ...).load(path)``."""

    @classmethod
    def name(cls) -> str:
        return "osmpbf"

    def schema(self) -> str:
        return SCHEMAS[self.options.get("kind", "node")]

    def reader(self, schema):
        return PbfReader(dict(self.options))


def read_osm_pbf(spark: SparkSession, paths: str | list[str], kind: str, blocks_per_task: int = 0) -> DataFrame:
    """Elements of one kind from block-format files (a file, a folder, or a list).

    A task reads ``blocks_per_task`` blocks or, by default, about ``BYTES_PER_TASK`` of them.
    """
    if kind not in SCHEMAS:
        raise ValueError(f"kind must be one of {sorted(SCHEMAS)}")
    spark.dataSource.register(PbfDataSource)
    joined = paths if isinstance(paths, str) else ",".join(paths)
    return (
        spark.read.format("osmpbf")
        .option("kind", kind)
        .option("blocksPerTask", str(blocks_per_task))
        .option("path", joined)
        .load()
    )
