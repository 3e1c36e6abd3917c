"""Part numbers against a plain sort, and part 1's centre where part 1 has other tags."""

from collections import defaultdict

from helpers import sf_dir

from geodensity.operators.boundaries import number_parts
from geodensity.plans.density import admin_parts
from geodensity.sources.tables import Extract


def test_parts_follow_their_boxes(spark):
    polygons = Extract(spark, sf_dir("odd")).boundary_polygons
    by_id = defaultdict(list)
    for r in number_parts(polygons).collect():
        by_id[r["osm_id"]].append(r)
    assert sum(map(len, by_id.values())) == polygons.count()
    assert max(map(len, by_id.values())) > 1
    for rows in by_id.values():
        rows.sort(key=lambda r: r["part_no"])
        boxes = [(r["xmin"], r["ymin"], r["xmax"], r["ymax"], r["way_area"]) for r in rows]
        assert [r["part_no"] for r in rows] == list(range(1, len(rows) + 1))
        assert boxes == sorted(boxes, key=lambda b: tuple(float("-inf") if v is None else v for v in b))
        first = rows[0]
        assert {(r["first_x"], r["first_y"]) for r in rows} == {((boxes[0][0] + boxes[0][2]) / 2, (boxes[0][1] + boxes[0][3]) / 2)} or first["xmin"] is None
