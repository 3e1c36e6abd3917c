"""Reference SQL (DuckDB dialect) for jobs over the raw elements, used by the tests."""

from __future__ import annotations

CURRENT_NODES_SQL = """
SELECT id, version, ts, uid, lon, lat, tags
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) AS rn FROM osm_nodes)
WHERE rn = 1
"""

DUPLICATE_VERSIONS_SQL = """
WITH t AS (
    SELECT 'node' AS kind, id, version FROM osm_nodes UNION ALL SELECT 'way', id, version FROM osm_ways
)
SELECT kind, id, count(*) AS n_rows, count(DISTINCT version) AS n_versions, max(version) AS max_version,
    count(*) - count(DISTINCT version) AS exact_copies
FROM t GROUP BY kind, id HAVING count(*) > 1
"""

UNCLOSED_RINGS_SQL = """
WITH rels AS (
    SELECT id, members FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) rn FROM osm_relations)
    WHERE rn = 1 AND tags['type'] IN ('boundary', 'multipolygon')
), ways AS (
    SELECT id, refs FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) rn FROM osm_ways)
    WHERE rn = 1
), mw AS (
    SELECT DISTINCT r.id AS relation_id, m.ref AS way_id
    FROM rels r, unnest(r.members) AS u(m) WHERE m.type = 'way'
), j AS (
    SELECT mw.relation_id, mw.way_id, w.refs FROM mw LEFT JOIN ways w ON w.id = mw.way_id
), ends AS (
    SELECT relation_id, refs[1] AS node_id FROM j WHERE len(refs) > 0
    UNION ALL SELECT relation_id, refs[len(refs)] FROM j WHERE len(refs) > 0
), odd AS (
    SELECT relation_id, count(*) AS n_open_ends FROM (
        SELECT relation_id, node_id FROM ends GROUP BY ALL HAVING count(*) % 2 = 1
    ) GROUP BY relation_id
)
SELECT j.relation_id, CAST(count(*) AS INTEGER) AS n_member_ways,
    CAST(count(*) FILTER (WHERE refs IS NULL) AS INTEGER) AS n_absent_ways,
    CAST(coalesce(min(o.n_open_ends), 0) AS INTEGER) AS n_open_ends
FROM j LEFT JOIN odd o USING (relation_id)
GROUP BY j.relation_id
HAVING count(*) FILTER (WHERE refs IS NULL) > 0 OR coalesce(min(o.n_open_ends), 0) > 0
"""

MISSING_REFERENCES_SQL = """
WITH ways AS (
    SELECT id, refs FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) rn FROM osm_ways) WHERE rn = 1
), rels AS (
    SELECT id, members FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) rn FROM osm_relations)
    WHERE rn = 1
), refs AS (
    SELECT 'way' AS kind, id, 'node' AS member_kind, unnest(refs) AS ref FROM ways
    UNION ALL
    SELECT 'relation', id, m.type, m.ref FROM rels, unnest(members) AS u(m)
)
SELECT kind, id, member_kind, count(*) AS n_missing FROM refs
WHERE (member_kind = 'node' AND ref NOT IN (SELECT id FROM osm_nodes))
   OR (member_kind = 'way' AND ref NOT IN (SELECT id FROM osm_ways))
   OR (member_kind = 'relation' AND ref NOT IN (SELECT id FROM osm_relations))
GROUP BY ALL
"""

PROJECT_NODE_TAGS_SQL = """
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version DESC) rn FROM osm_nodes) WHERE rn = 1
)
SELECT id, tags['admin_level'] AS admin_level, tags['boundary'] AS boundary, tags['population'] AS population,
    tags['name'] AS name, tags['place'] AS place
FROM cur
WHERE list_has_any(map_keys(tags), ['admin_level', 'boundary', 'population', 'name', 'place'])
"""
