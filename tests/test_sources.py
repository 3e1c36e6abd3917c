"""WKT parsing and the block-format reader on a file assembled byte by byte in the test."""

import datetime as dt
import os
import struct
import tempfile
import zlib

from geodensity.sources.pbf import packed_varints, read_osm_pbf, unzigzag


def varint(v):
    out = bytearray()
    while True:
        out.append((v & 0x7F) | (0x80 if v > 0x7F else 0))
        v >>= 7
        if not v:
            return bytes(out)


def zz(v):
    return v * 2 if v >= 0 else -v * 2 - 1


def ld(no, payload):
    return varint(no << 3 | 2) + varint(len(payload)) + payload


def vi(no, v):
    return varint(no << 3) + varint(v)


def test_varint_helpers():
    data = varint(1) + varint(300) + varint(zz(-5))
    assert packed_varints(data).tolist() == [1, 300, zz(-5)]
    assert unzigzag(packed_varints(varint(zz(-5)) + varint(zz(7)))).tolist() == [-5, 7]


def test_reader_on_hand_assembled_file(spark):
    strings = ld(1, b"") + ld(1, b"name") + ld(1, "Zürich".encode()) + ld(1, b"outer")
    ids = b"".join(varint(zz(d)) for d in (100, 2))
    lats = b"".join(varint(zz(d)) for d in (473000000, 10))
    lons = b"".join(varint(zz(d)) for d in (85000000, -20))
    info = ld(1, varint(3) + varint(1)) + ld(2, varint(zz(1700000000)) + varint(zz(60))) + ld(4, varint(zz(42)) + varint(zz(-43)))
    dense = ld(1, ids) + ld(5, info) + ld(8, lats) + ld(9, lons) + ld(10, varint(1) + varint(2) + varint(0) + varint(0))
    way = vi(1, 7) + ld(2, varint(1)) + ld(3, varint(2)) + ld(4, vi(1, 2) + vi(2, 1700000500) + vi(4, 9)) + ld(8, varint(zz(100)) + varint(zz(2)))
    rel = vi(1, 8) + ld(4, vi(1, 1)) + ld(8, varint(3)) + ld(9, varint(zz(7))) + ld(10, varint(1))
    block = ld(1, strings) + ld(2, ld(2, dense)) + ld(2, ld(3, way) + ld(4, rel))
    plain = vi(1, zz(-5)) + ld(2, varint(1)) + ld(3, varint(2)) + ld(4, vi(1, 4) + vi(2, 1700000000) + vi(4, 42)) + vi(8, zz(-473000000)) + vi(9, zz(85000000))
    plain_block = ld(1, strings) + ld(2, ld(1, plain) + ld(1, vi(1, zz(6)) + vi(8, zz(1)) + vi(9, zz(2))))

    def blob(kind, payload):
        body = vi(2, len(payload)) + ld(3, zlib.compress(payload))
        header = ld(1, kind) + vi(3, len(body))
        return struct.pack(">I", len(header)) + header + body

    folder = tempfile.mkdtemp(prefix="geodensity-pbf-")
    path = os.path.join(folder, "tiny.osm.pbf")
    with open(path, "wb") as f:
        f.write(blob(b"OSMHeader", ld(4, b"OsmSchema-V0.6")) + blob(b"OSMData", block) + blob(b"OSMData", block))
    nodes = read_osm_pbf(spark, path, "node").orderBy("id").collect()
    assert len(nodes) == 4 and read_osm_pbf(spark, path, "node", blocks_per_task=1).rdd.getNumPartitions() == 2
    many = os.path.join(folder, "many-small-blocks.osm.pbf")
    with open(many, "wb") as f:
        f.write(blob(b"OSMHeader", ld(4, b"OsmSchema-V0.6")) + 40 * blob(b"OSMData", block))
    together = read_osm_pbf(spark, many, "node")
    assert (together.rdd.getNumPartitions(), together.count()) == (1, 80)
    os.remove(many)
    n0, n1 = nodes[0], nodes[2]
    assert (n0.id, n0.version, n0.uid, n0.tags) == (100, 3, 42, {"name": "Zürich"})
    assert (n1.id, n1.version, n1.uid, n1.tags) == (102, 1, None, {})
    assert abs(n0.lat - 47.3) < 1e-9 and abs(n0.lon - 8.5) < 1e-9 and abs(n1.lon - 8.499998) < 1e-9
    assert n0.ts == dt.datetime(2023, 11, 14, 22, 13, 20)
    with open(os.path.join(folder, "plain.osm.pbf"), "wb") as f:
        f.write(blob(b"OSMHeader", ld(4, b"OsmSchema-V0.6")) + blob(b"OSMData", plain_block))
    assert read_osm_pbf(spark, folder, "node").count() == 6 and read_osm_pbf(spark, f"file://{folder}", "way").count() == 2
    a, b = read_osm_pbf(spark, os.path.join(folder, "plain.osm.pbf"), "node").orderBy("id").collect()
    assert (a.id, a.version, a.uid, a.tags, a.ts) == (-5, 4, 42, {"name": "Zürich"}, n0.ts) and (a.lat, a.lon) == (-n0.lat, n0.lon)
    assert (b.id, b.version, b.uid, b.tags, b.ts) == (6, None, None, {}, None) and (b.lat, b.lon) == (1e-7, 2e-7)
    ways = read_osm_pbf(spark, path, "way").collect()
    assert (ways[0].id, ways[0].refs, ways[0].tags, ways[0].uid) == (7, [100, 102], {"name": "Zürich"}, 9)
    rels = read_osm_pbf(spark, path, "relation").collect()
    assert rels[0].members == [{"type": "way", "ref": 7, "role": "outer"}] or rels[0].members[0].asDict() == {"type": "way", "ref": 7, "role": "outer"}
