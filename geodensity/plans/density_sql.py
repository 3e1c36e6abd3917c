"""Reference SQL (DuckDB dialect) for the density jobs, used by the tests.

These queries restate each job's result relationally, with no geometry
library: vertices are unnested with their positions, the equal-area
projection is written out column by column, areas come from a windowed
shoelace sum and containment from counting edge crossings. They run over
views named after the tables (``boundary_polygons``, ``place_points``, ...)
and are deliberately independent of the Spark code's higher-order
functions, so the two implementations check each other.
"""

from __future__ import annotations

from geodensity.functions.projection import (
    LAEA,
    LAEA_FALSE_EASTING,
    LAEA_FALSE_NORTHING,
    MERCATOR_R,
)

_C = {k: repr(v) for k, v in LAEA.items()}
_R = repr(MERCATOR_R)

# Area parts numbered per osm_id, their vertices, and each part's EPSG:3035 area.
PARTS_CTE = f"""
bp AS (
    SELECT *,
        row_number() OVER (PARTITION BY osm_id ORDER BY
            list_min(list_transform(way[1], lambda p: p.x)), list_min(list_transform(way[1], lambda p: p.y)),
            list_max(list_transform(way[1], lambda p: p.x)), list_max(list_transform(way[1], lambda p: p.y)),
            way_area, admin_level NULLS FIRST, boundary NULLS FIRST, name NULLS FIRST,
            population NULLS FIRST, place NULLS FIRST) AS part_no,
        count(*) OVER (PARTITION BY osm_id) AS n_rows,
        list_min(list_transform(way[1], lambda p: p.x)) AS bxmin,
        list_min(list_transform(way[1], lambda p: p.y)) AS bymin,
        list_max(list_transform(way[1], lambda p: p.x)) AS bxmax,
        list_max(list_transform(way[1], lambda p: p.y)) AS bymax
    FROM boundary_polygons
),
admin AS (
    SELECT * FROM bp WHERE boundary = 'administrative' AND admin_level IN ('4', '6', '8')
),
rings AS (
    SELECT osm_id, part_no, ring_no, way[ring_no] AS ring FROM admin, range(1, len(way) + 1) t(ring_no)
),
verts AS (
    SELECT osm_id, part_no, ring_no, i, ring[i].x AS x, ring[i].y AS y
    FROM rings, range(1, len(ring) + 1) t(i)
),
proj1 AS (
    SELECT *, x / {_R} - {_C['lam0']} AS lam, tanh(y / {_R}) AS s FROM verts
),
proj2 AS (
    SELECT *, (1 - {_C['e2']}) * (s / (1 - {_C['e2']} * s * s)
        - ln((1 - {_C['e']} * s) / (1 + {_C['e']} * s)) / (2 * {_C['e']})) / {_C['qp']} AS sb
    FROM proj1
),
proj3 AS (
    SELECT *, sqrt(greatest(0.0, 1 - sb * sb)) AS cb FROM proj2
),
proj4 AS (
    SELECT *, {_C['rq']} * sqrt(2 / (1 + {_C['sin_b0']} * sb + {_C['cos_b0']} * cb * cos(lam))) AS bb FROM proj3
),
laea AS (
    SELECT osm_id, part_no, ring_no, i,
        {LAEA_FALSE_EASTING!r} + bb * {_C['d']} * cb * sin(lam) AS e,
        {LAEA_FALSE_NORTHING!r} + (bb / {_C['d']}) * ({_C['cos_b0']} * sb - {_C['sin_b0']} * cb * cos(lam)) AS n
    FROM proj4
),
laea_next AS (
    SELECT *,
        first_value(e) OVER w AS e1, first_value(n) OVER w AS n1,
        lead(e) OVER w AS e_next, lead(n) OVER w AS n_next
    FROM laea
    WINDOW w AS (PARTITION BY osm_id, part_no, ring_no ORDER BY i
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
ring_km2 AS (
    SELECT osm_id, part_no, ring_no,
        abs(coalesce(sum((e - e1) * (n_next - n1) - (e_next - e1) * (n - n1)), 0.0)) / 2 / 1e6 AS km2
    FROM laea_next GROUP BY osm_id, part_no, ring_no
),
part_km2 AS (
    SELECT a.osm_id, a.part_no,
        coalesce(sum(CASE WHEN r.ring_no = 1 THEN r.km2 ELSE -r.km2 END), 0.0) AS part_km2
    FROM admin a LEFT JOIN ring_km2 r USING (osm_id, part_no)
    GROUP BY a.osm_id, a.part_no
),
total_km2 AS (
    SELECT osm_id, sum(part_km2) AS area_km2 FROM part_km2 GROUP BY osm_id
),
ap AS (
    SELECT a.osm_id, a.part_no, a.name, a.admin_level, a.population AS own_text, a.n_rows,
        a.way_area, a.bxmin, a.bymin, a.bxmax, a.bymax,
        regexp_full_match(a.population, '[0-9]+') AND try_cast(a.population AS BIGINT) IS NOT NULL AS own_valid,
        CASE WHEN regexp_full_match(a.population, '[0-9]+') THEN try_cast(a.population AS BIGINT) END AS own_population,
        p.part_km2, t.area_km2
    FROM admin a JOIN part_km2 p USING (osm_id, part_no) JOIN total_km2 t USING (osm_id)
)
"""

# Settlement nodes matched to the part carrying their name, strictly inside.
MATCHES_CTE = """
places AS (
    SELECT osm_id AS place_osm_id, name AS place_name, population AS population_text,
        try_cast(population AS BIGINT) AS population, way.x AS px, way.y AS py
    FROM place_points
    WHERE place IN ('municipality', 'borough', 'suburb', 'city', 'town', 'village')
      AND regexp_full_match(population, '[0-9]+') AND try_cast(population AS BIGINT) IS NOT NULL
),
edges AS (
    SELECT osm_id, part_no, ring_no, x AS ax, y AS ay,
        lead(x) OVER w AS bx, lead(y) OVER w AS by_
    FROM verts
    WINDOW w AS (PARTITION BY osm_id, part_no, ring_no ORDER BY i)
),
cand AS (
    SELECT ap.osm_id, ap.part_no, pl.*
    FROM ap JOIN places pl ON ap.name = pl.place_name
     AND pl.px > ap.bxmin AND pl.px < ap.bxmax AND pl.py > ap.bymin AND pl.py < ap.bymax
),
cand_test AS (
    SELECT c.osm_id, c.part_no, c.place_osm_id, c.population_text, c.population,
        sum(CASE WHEN (e.ay > c.py) <> (e.by_ > c.py)
                  AND c.px < e.ax + (c.py - e.ay) * (e.bx - e.ax) / (e.by_ - e.ay) THEN 1 ELSE 0 END) AS n_cross,
        bool_or((e.bx - e.ax) * (c.py - e.ay) - (e.by_ - e.ay) * (c.px - e.ax) = 0
                AND c.px BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx)
                AND c.py BETWEEN least(e.ay, e.by_) AND greatest(e.ay, e.by_)) AS on_edge
    FROM cand c JOIN edges e ON c.osm_id = e.osm_id AND c.part_no = e.part_no AND e.bx IS NOT NULL
    GROUP BY ALL
),
matches AS (
    SELECT osm_id, part_no, place_osm_id, population_text, population
    FROM cand_test WHERE n_cross % 2 = 1 AND NOT on_edge
)
"""

# The four branches, the union and the flags.
DENSITY_CTE = """
multi_tag AS (
    SELECT osm_id, part_no, name, own_population AS population, area_km2, 'tag' AS source
    FROM ap WHERE n_rows > 1 AND own_valid
),
multi_node_parts AS (
    SELECT * FROM ap WHERE n_rows > 1 AND NOT own_valid
),
multi_unique AS (
    SELECT m.osm_id, m.population_text, min(m.population) AS population
    FROM matches m JOIN multi_node_parts p USING (osm_id, part_no)
    GROUP BY m.osm_id, m.population_text HAVING count(*) = 1
),
multi_node AS (
    SELECT DISTINCT p.osm_id, p.part_no, p.name, u.population, p.area_km2, 'node' AS source
    FROM multi_node_parts p JOIN multi_unique u USING (osm_id)
),
single_tag AS (
    SELECT osm_id, part_no, name, own_population AS population, area_km2, 'tag' AS source
    FROM ap WHERE n_rows = 1 AND own_valid
),
single_node AS (
    SELECT DISTINCT p.osm_id, p.part_no, p.name, m.population, p.area_km2, 'node' AS source
    FROM ap p JOIN matches m USING (osm_id, part_no)
    WHERE p.n_rows = 1 AND NOT p.own_valid
),
resolved AS (
    SELECT osm_id FROM multi_tag UNION SELECT osm_id FROM multi_node
    UNION SELECT osm_id FROM single_tag UNION SELECT osm_id FROM single_node
),
unknown AS (
    SELECT osm_id, part_no, name, CAST(NULL AS BIGINT) AS population, area_km2, 'none' AS source
    FROM ap WHERE admin_level IN ('6', '8') AND name IS NOT NULL
      AND osm_id NOT IN (SELECT osm_id FROM resolved)
),
density_rows AS (
    SELECT *, CASE WHEN area_km2 > 0 THEN CAST(round_even(population / area_km2, 0) AS BIGINT) END
        AS population_per_km2
    FROM (SELECT * FROM multi_tag UNION ALL SELECT * FROM multi_node UNION ALL SELECT * FROM single_tag
          UNION ALL SELECT * FROM single_node UNION ALL SELECT * FROM unknown)
),
density AS (
    SELECT osm_id, part_no, name, population, area_km2, population_per_km2,
        CASE WHEN population_per_km2 = (SELECT min(population_per_km2) FROM density_rows) THEN 'min'
             WHEN population_per_km2 = (SELECT max(population_per_km2) FROM density_rows) THEN 'max' END AS flags,
        source
    FROM density_rows
)
"""

_BASE = "WITH " + PARTS_CTE.strip() + ",\n" + MATCHES_CTE.strip() + ",\n" + DENSITY_CTE.strip() + "\n"

POPULATION_DENSITY_SQL = _BASE + "SELECT * FROM density"

SINGLE_PART_TAG_DENSITY_SQL = (
    _BASE
    + """SELECT osm_id, name, own_population AS population, area_km2,
    CASE WHEN area_km2 > 0 THEN CAST(round_even(own_population / area_km2, 0) AS BIGINT) END AS population_per_km2
FROM ap WHERE n_rows = 1 AND own_valid"""
)

MATCH_PLACES_SQL = (
    _BASE
    + """SELECT ap.osm_id, ap.part_no, m.place_osm_id, m.population
FROM ap LEFT JOIN matches m USING (osm_id, part_no)"""
)

BOUNDARY_AREAS_SQL = (
    _BASE
    + """SELECT osm_id, name, sum(part_km2) AS area_km2, count(*) AS n_parts FROM ap GROUP BY osm_id, name"""
)

UNIQUE_NODE_POPULATIONS_SQL = (
    _BASE
    + """SELECT u.osm_id, (SELECT min(name) FROM multi_node_parts p WHERE p.osm_id = u.osm_id) AS name,
    u.population_text AS population
FROM multi_unique u"""
)

WITH_DENSITY_SQL = (
    _BASE
    + """SELECT osm_id, part_no, own_population AS population, part_km2 AS area_km2,
    CASE WHEN part_km2 > 0 THEN CAST(round_even(own_population / part_km2, 0) AS BIGINT) END AS population_per_km2
FROM ap WHERE own_valid"""
)

DENSITY_MULTI_TAG_SQL = (
    _BASE
    + """SELECT osm_id, part_no, name, population, area_km2, population_per_km2, NULL AS flags, source
FROM density_rows WHERE source = 'tag' AND osm_id IN (SELECT osm_id FROM multi_tag)"""
)

DENSITY_MULTI_NODE_SQL = (
    _BASE
    + """SELECT osm_id, part_no, name, population, area_km2, population_per_km2, NULL AS flags, source
FROM density_rows WHERE source = 'node' AND osm_id IN (SELECT osm_id FROM multi_node)"""
)

DENSITY_SINGLE_SQL = (
    _BASE
    + """SELECT osm_id, part_no, name, population, area_km2, population_per_km2, NULL AS flags, source
FROM density_rows WHERE source IN ('tag', 'node')
  AND osm_id IN (SELECT osm_id FROM single_tag UNION SELECT osm_id FROM single_node)"""
)

DENSITY_UNKNOWN_SQL = (
    _BASE
    + """SELECT osm_id, part_no, name, population, area_km2, population_per_km2, NULL AS flags, source
FROM density_rows WHERE source = 'none'"""
)

FLAG_EXTREMES_SQL = (
    _BASE
    + """SELECT osm_id, part_no, population, population_per_km2, flags FROM density WHERE flags IS NOT NULL"""
)

PART_EQUAL_AREA_SQL = (
    "WITH "
    + PARTS_CTE.strip().replace(
        "admin AS (\n    SELECT * FROM bp WHERE boundary = 'administrative' AND admin_level IN ('4', '6', '8')\n)",
        "admin AS (\n    SELECT * FROM bp\n)",
    )
    + "\nSELECT osm_id, part_no, part_km2 AS area_km2, CAST(way_area AS DOUBLE) AS way_area FROM ap"
)

PART_COUNTS_SQL = """SELECT osm_id, count(*) AS n_parts, count(*) > 1 AS multi FROM boundary_polygons GROUP BY osm_id"""

ADMIN_BOUNDARIES_SQL = (
    "WITH " + PARTS_CTE.strip() + "\nSELECT osm_id, part_no, admin_level, name, population FROM admin"
)

PARSE_POPULATION_SQL = """
SELECT population,
    CASE WHEN regexp_full_match(population, '[0-9]+') THEN try_cast(population AS BIGINT) END AS value
FROM (SELECT population FROM boundary_polygons UNION SELECT population FROM place_points)
WHERE population IS NOT NULL
"""

POPULATED_PLACES_SQL = """
SELECT osm_id, name, place, CAST(population AS BIGINT) AS population, way.x AS x, way.y AS y
FROM place_points
WHERE place IN ('municipality', 'borough', 'suburb', 'city', 'town', 'village')
  AND regexp_full_match(population, '[0-9]+') AND try_cast(population AS BIGINT) IS NOT NULL
"""

_CLASS_CASE = """CASE WHEN population_per_km2 IS NULL THEN NULL
    WHEN population_per_km2 >= 38400 THEN 13 WHEN population_per_km2 >= 19200 THEN 12
    WHEN population_per_km2 >= 9600 THEN 11 WHEN population_per_km2 >= 4800 THEN 10
    WHEN population_per_km2 >= 2400 THEN 9 WHEN population_per_km2 >= 1200 THEN 8
    WHEN population_per_km2 >= 640 THEN 7 WHEN population_per_km2 >= 320 THEN 6
    WHEN population_per_km2 >= 160 THEN 5 WHEN population_per_km2 >= 80 THEN 4
    WHEN population_per_km2 >= 40 THEN 3 WHEN population_per_km2 >= 20 THEN 2
    WHEN population_per_km2 >= 10 THEN 1 ELSE 0 END"""

DENSITY_CLASS_SQL = (
    _BASE
    + f"""SELECT osm_id, part_no, population, population_per_km2, {_CLASS_CASE} AS class,
    CASE {_CLASS_CASE} WHEN 0 THEN '#00ff00' WHEN 1 THEN '#00dd00' WHEN 2 THEN '#00cc00' WHEN 3 THEN '#00bb00'
        WHEN 4 THEN '#00aa00' WHEN 5 THEN '#009900' WHEN 6 THEN '#008800' WHEN 7 THEN '#007700'
        WHEN 8 THEN '#006600' WHEN 9 THEN '#005500' WHEN 10 THEN '#004400' WHEN 11 THEN '#003300'
        WHEN 12 THEN '#002200' WHEN 13 THEN '#001100' ELSE '#ff8c00' END AS fill
FROM density"""
)

CLASS_HISTOGRAM_SQL = (
    "WITH classed AS ("
    + DENSITY_CLASS_SQL
    + """)
SELECT class, min(fill) AS fill, count(*) AS n_rows, count(DISTINCT (osm_id, part_no)) AS n_parts,
    count(DISTINCT osm_id) AS n_boundaries
FROM classed GROUP BY class"""
)

LAYER_BORDERS_SQL = """
WITH lines AS (
    SELECT osm_id, way FROM border_lines
    WHERE boundary = 'administrative' AND admin_level = '2' AND osm_id > 0
), segs AS (
    SELECT osm_id, way[i] AS a, way[i + 1] AS b FROM lines, range(1, len(way)) t(i)
)
SELECT l.osm_id, CAST(len(l.way) AS INTEGER) AS n_points,
    coalesce((SELECT sum(sqrt((b.x - a.x) * (b.x - a.x) + (b.y - a.y) * (b.y - a.y))) FROM segs s WHERE s.osm_id = l.osm_id), 0.0)
        AS length_m,
    '#ff0000' AS stroke
FROM lines l
"""

VIEWPORT_BOUNDS_SQL = f"""
WITH v AS (
    SELECT view_id, 2 * 20037508.34 / (256 * pow(2, zoom)) AS res_m, width, height, scale,
        {_R} * radians(lon) AS cx, {_R} * ln(tan(pi() / 4 + radians(lat) / 2)) AS cy
    FROM viewports
    WHERE zoom IS NOT NULL AND zoom BETWEEN 0 AND 22 AND width >= 1 AND height >= 1 AND scale >= 1
      AND abs(lat) < 85.0511
)
SELECT view_id, res_m, cx - res_m * width / 2 AS xmin, cy - res_m * height / 2 AS ymin,
    cx + res_m * width / 2 AS xmax, cy + res_m * height / 2 AS ymax, res_m / 0.00028 * scale AS scale_denominator
FROM v
"""

_DENSITY_WITH_AREA = (
    _BASE
    + """, dwa AS (
    SELECT d.*, CAST(a.way_area AS DOUBLE) AS way_area,
        CASE WHEN d.population_per_km2 IS NULL THEN 'unknown' ELSE 'choropleth' END AS layer
    FROM density d JOIN ap a USING (osm_id, part_no)
)
"""
)

DRAW_ORDER_SQL = (
    _DENSITY_WITH_AREA
    + """SELECT osm_id, part_no, population, layer, way_area,
    row_number() OVER (PARTITION BY layer ORDER BY way_area DESC NULLS FIRST, osm_id, part_no, population NULLS FIRST)
        AS draw_rank
FROM dwa"""
)

LAYER_UNKNOWN_SQL = (
    _DENSITY_WITH_AREA
    + """SELECT osm_id, part_no, name, way_area, '#ff8c00' AS fill,
    row_number() OVER (ORDER BY way_area DESC NULLS FIRST, osm_id, part_no) AS draw_rank
FROM (SELECT DISTINCT osm_id, part_no, name, way_area FROM dwa WHERE layer = 'unknown')"""
)

VISIBLE_LAYERS_SQL = (
    "WITH vb AS ("
    + VIEWPORT_BOUNDS_SQL
    + """), layers(layer, layer_order, max_scale) AS (
    VALUES ('unknown', 1, NULL), ('choropleth', 2, NULL), ('outlines', 3, 400000.0), ('borders', 4, NULL),
           ('extreme_labels', 6, NULL), ('labels', 7, 400000.0)
)
SELECT view_id, layer, layer_order FROM vb, layers
WHERE max_scale IS NULL OR scale_denominator < max_scale"""
)

FEATURES_PER_TILE_SQL = (
    _BASE
    + """, parts AS (
    SELECT DISTINCT d.osm_id, d.part_no, a.bxmin, a.bymin, a.bxmax, a.bymax,
        max(CASE WHEN d.population_per_km2 IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY d.osm_id, d.part_no) AS unknown
    FROM density d JOIN ap a USING (osm_id, part_no)
), spans AS (
    SELECT *, 2 * 20037508.342789244 / 256.0 AS side FROM parts
), tiles AS (
    SELECT osm_id, part_no, unknown, tx, ty
    FROM spans,
        range(CAST(ceil((bxmin + 20037508.342789244) / side) AS BIGINT) - 1, CAST(floor((bxmax + 20037508.342789244) / side) AS BIGINT) + 1) a(tx),
        range(CAST(ceil((20037508.342789244 - bymax) / side) AS BIGINT) - 1, CAST(floor((20037508.342789244 - bymin) / side) AS BIGINT) + 1) b(ty)
)
SELECT 8 AS z, CAST(tx AS INTEGER) AS x, CAST(ty AS INTEGER) AS y, count(*) AS n_parts, sum(unknown) AS n_unknown
FROM tiles GROUP BY tx, ty"""
)

LAYER_CHOROPLETH_SQL = (
    "WITH classed AS ("
    + DENSITY_CLASS_SQL
    + "), areas AS ("
    + ADMIN_BOUNDARIES_SQL.replace("SELECT osm_id, part_no, admin_level, name, population FROM admin", "SELECT osm_id, part_no, CAST(way_area AS DOUBLE) AS way_area FROM admin")
    + """)
SELECT c.osm_id, c.part_no, c.population, c.population_per_km2, c.class, c.fill,
    row_number() OVER (ORDER BY a.way_area DESC NULLS FIRST, c.osm_id, c.part_no, c.population NULLS FIRST) AS draw_rank
FROM classed c JOIN areas a USING (osm_id, part_no)
WHERE c.population_per_km2 IS NOT NULL"""
)

TAG_NODE_CONFLICTS_SQL = (
    _BASE
    + """SELECT ap.osm_id, ap.own_population AS tag_population, m.place_osm_id, m.population AS place_population
FROM ap JOIN matches m USING (osm_id, part_no)
WHERE ap.n_rows = 1 AND ap.own_valid AND m.population <> ap.own_population"""
)

DENSITY_BY_LEVEL_SQL = (
    _BASE
    + """, per AS (
    SELECT a.admin_level, d.osm_id, max(CASE WHEN d.population_per_km2 IS NOT NULL THEN 1 ELSE 0 END) AS known,
        min(d.population_per_km2) AS lo, max(d.population_per_km2) AS hi, min(d.area_km2) AS area_km2
    FROM density d JOIN ap a USING (osm_id, part_no) GROUP BY ALL
)
SELECT admin_level, count(*) AS n_boundaries, CAST(sum(known) AS BIGINT) AS n_known, min(lo) AS min_density,
    max(hi) AS max_density, sum(area_km2) AS area_km2
FROM per GROUP BY admin_level"""
)

INVALID_POPULATION_TAGS_SQL = """
SELECT DISTINCT 'boundary_polygons' AS source, osm_id, population FROM boundary_polygons
WHERE boundary = 'administrative' AND admin_level IN ('4', '6', '8') AND population IS NOT NULL
  AND NOT (regexp_full_match(population, '[0-9]+') AND try_cast(population AS BIGINT) IS NOT NULL)
UNION
SELECT DISTINCT 'place_points', osm_id, population FROM place_points
WHERE place IN ('municipality', 'borough', 'suburb', 'city', 'town', 'village') AND population IS NOT NULL
  AND NOT (regexp_full_match(population, '[0-9]+') AND try_cast(population AS BIGINT) IS NOT NULL)
"""

LAYER_OUTLINES_SQL = (
    _BASE
    + """, known AS (SELECT DISTINCT osm_id, part_no FROM density WHERE population_per_km2 IS NOT NULL),
segs AS (
    SELECT e.osm_id, e.part_no, e.ring_no, sqrt((e.bx - e.ax) * (e.bx - e.ax) + (e.by_ - e.ay) * (e.by_ - e.ay)) AS len
    FROM edges e WHERE e.bx IS NOT NULL
)
SELECT k.osm_id, k.part_no, CAST(r.ring_no - 1 AS INTEGER) AS ring_no, CAST(len(r.ring) AS INTEGER) AS n_vertices,
    coalesce((SELECT sum(len) FROM segs s WHERE s.osm_id = k.osm_id AND s.part_no = k.part_no AND s.ring_no = r.ring_no), 0.0)
        AS length_m,
    '#ffffff' AS stroke
FROM known k JOIN rings r USING (osm_id, part_no)"""
)

ADMIN_HIERARCHY_SQL = (
    "WITH "
    + PARTS_CTE.strip()
    + """,
edges AS (
    SELECT osm_id, part_no, x AS ax, y AS ay, lead(x) OVER w AS bx, lead(y) OVER w AS by_
    FROM verts WINDOW w AS (PARTITION BY osm_id, part_no, ring_no ORDER BY i)
),
kids AS (
    SELECT osm_id AS child_id, (bxmin + bxmax) / 2 AS px, (bymin + bymax) / 2 AS py
    FROM bp WHERE part_no = 1 AND osm_id IN (SELECT osm_id FROM ap WHERE admin_level = '8')
),
cand AS (
    SELECT k.child_id, k.px, k.py, p.osm_id, p.part_no, p.admin_level
    FROM kids k JOIN ap p ON p.admin_level IN ('4', '6')
     AND k.px > p.bxmin AND k.px < p.bxmax AND k.py > p.bymin AND k.py < p.bymax
),
tested AS (
    SELECT c.child_id, c.osm_id, c.admin_level,
        sum(CASE WHEN (e.ay > c.py) <> (e.by_ > c.py)
                  AND c.px < e.ax + (c.py - e.ay) * (e.bx - e.ax) / (e.by_ - e.ay) THEN 1 ELSE 0 END) AS n_cross,
        bool_or((e.bx - e.ax) * (c.py - e.ay) - (e.by_ - e.ay) * (c.px - e.ax) = 0
                AND c.px BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx)
                AND c.py BETWEEN least(e.ay, e.by_) AND greatest(e.ay, e.by_)) AS on_edge
    FROM cand c JOIN edges e ON e.osm_id = c.osm_id AND e.part_no = c.part_no AND e.bx IS NOT NULL
    GROUP BY c.child_id, c.osm_id, c.part_no, c.admin_level
),
inside AS (SELECT * FROM tested WHERE n_cross % 2 = 1 AND NOT on_edge)
SELECT i.osm_id,
    (SELECT min(osm_id) FROM inside WHERE child_id = i.osm_id AND admin_level = '6') AS parent_6,
    (SELECT min(osm_id) FROM inside WHERE child_id = i.osm_id AND admin_level = '4') AS parent_4
FROM (SELECT DISTINCT osm_id FROM ap WHERE admin_level = '8') i"""
)

_CONTAINMENT_CTE = """,
kids AS (
    SELECT osm_id AS child_id, (bxmin + bxmax) / 2 AS px, (bymin + bymax) / 2 AS py
    FROM bp WHERE part_no = 1 AND osm_id IN (SELECT osm_id FROM ap WHERE admin_level = '8')
),
kid_cand AS (
    SELECT k.child_id, k.px, k.py, p.osm_id, p.part_no, p.admin_level
    FROM kids k JOIN ap p ON p.admin_level IN ('4', '6')
     AND k.px > p.bxmin AND k.px < p.bxmax AND k.py > p.bymin AND k.py < p.bymax
),
kid_tested AS (
    SELECT c.child_id, c.osm_id, c.admin_level,
        sum(CASE WHEN (e.ay > c.py) <> (e.by_ > c.py)
                  AND c.px < e.ax + (c.py - e.ay) * (e.bx - e.ax) / (e.by_ - e.ay) THEN 1 ELSE 0 END) AS n_cross,
        bool_or((e.bx - e.ax) * (c.py - e.ay) - (e.by_ - e.ay) * (c.px - e.ax) = 0
                AND c.px BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx)
                AND c.py BETWEEN least(e.ay, e.by_) AND greatest(e.ay, e.by_)) AS on_edge
    FROM kid_cand c JOIN edges e ON e.osm_id = c.osm_id AND e.part_no = c.part_no AND e.bx IS NOT NULL
    GROUP BY c.child_id, c.osm_id, c.part_no, c.admin_level
),
inside AS (SELECT DISTINCT child_id, osm_id AS parent_id, admin_level FROM kid_tested WHERE n_cross % 2 = 1 AND NOT on_edge)
"""

TOP_DENSITY_PER_STATE_SQL = (
    _BASE
    + _CONTAINMENT_CTE
    + """, munis AS (
    SELECT d.osm_id, min(d.name) AS name, max(d.population_per_km2) AS population_per_km2
    FROM density d JOIN ap a USING (osm_id, part_no)
    WHERE a.admin_level = '8' AND d.population_per_km2 IS NOT NULL GROUP BY d.osm_id
), ranked AS (
    SELECT i.parent_id AS state_osm_id, m.osm_id, m.name, m.population_per_km2,
        row_number() OVER (PARTITION BY i.parent_id ORDER BY m.population_per_km2 DESC, m.osm_id) AS rank
    FROM inside i JOIN munis m ON m.osm_id = i.child_id WHERE i.admin_level = '4'
)
SELECT state_osm_id, CAST(rank AS INTEGER) AS rank, osm_id, name, population_per_km2 FROM ranked WHERE rank <= 10"""
)

STATE_POPULATION_CHECK_SQL = (
    _BASE
    + _CONTAINMENT_CTE
    + """, districts AS (
    SELECT osm_id, min(name) AS name, max(own_population) AS own_population
    FROM ap WHERE admin_level = '6' AND own_valid GROUP BY osm_id
), figures AS (
    SELECT d.osm_id, max(d.population) AS population
    FROM density d JOIN ap a USING (osm_id, part_no)
    WHERE a.admin_level = '8' AND d.population IS NOT NULL
    GROUP BY d.osm_id HAVING count(DISTINCT d.population) = 1
), sums AS (
    SELECT i.parent_id, count(*) AS n_children, sum(f.population) AS children_population
    FROM inside i JOIN figures f ON f.osm_id = i.child_id
    WHERE i.parent_id IN (SELECT osm_id FROM districts)
    GROUP BY i.parent_id
)
SELECT d.osm_id, d.name, d.own_population, coalesce(s.n_children, 0) AS n_children,
    CAST(coalesce(s.children_population, 0) AS BIGINT) AS children_population,
    CASE WHEN d.own_population <> 0 THEN coalesce(s.children_population, 0) / d.own_population END AS ratio
FROM districts d LEFT JOIN sums s ON s.parent_id = d.osm_id"""
)

FEATURES_IN_VIEW_SQL = (
    _BASE
    + ", vb AS ("
    + VIEWPORT_BOUNDS_SQL
    + """), boxes AS (
    SELECT osm_id, part_no, min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax
    FROM verts WHERE (osm_id, part_no) IN (SELECT osm_id, part_no FROM density) GROUP BY osm_id, part_no
)
SELECT v.view_id, b.osm_id, b.part_no FROM vb v JOIN boxes b
  ON v.xmin <= b.xmax AND b.xmin <= v.xmax AND v.ymin <= b.ymax AND b.ymin <= v.ymax"""
)
