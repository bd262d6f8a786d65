"""DuckDB SQL for the stored forest queries. SHAP values are tested by brute force instead."""

from panelcast.config import DEFAULT_CONFIG
from panelcast.plans.series_sql import FEATURE_TABLE_BUILD, NEXT_DAY_FEATURES

_NODES = """
SELECT tree_id, country, generate_subscripts(nodes, 1) - 1 AS node_no, unnest(nodes, recursive := true)
FROM forest_trees
"""

_SPLIT_VALUE = (
    "CASE feature "
    + " ".join(f"WHEN '{name}' THEN {name}" for name in DEFAULT_CONFIG.features)
    + " END"
)

# SQL template: the placeholder takes a query that returns feature rows.
_TREE_TRAVERSAL = f"""
WITH RECURSIVE days AS MATERIALIZED ({{}}), tree_nodes AS MATERIALIZED ({_NODES}),
walk AS (
    SELECT country, obs_date, tree_id, 0 AS node_no FROM days JOIN forest_trees USING (country)
    UNION ALL
    SELECT country, obs_date, tree_id, if({_SPLIT_VALUE} <= threshold, left_node, right_node)
    FROM walk JOIN tree_nodes USING (country, tree_id, node_no) JOIN days USING (country, obs_date)
    WHERE feature IS NOT NULL
)
SELECT country, obs_date, y AS actual, avg(node_value) AS prediction
FROM walk JOIN tree_nodes USING (country, tree_id, node_no) JOIN days USING (country, obs_date)
WHERE feature IS NULL GROUP BY ALL
"""

STORED_FOREST_SCORING = _TREE_TRAVERSAL.format(FEATURE_TABLE_BUILD)

STORED_FOREST_NEXT_DAY = (
    f"SELECT * EXCLUDE (actual) FROM ({_TREE_TRAVERSAL.format(NEXT_DAY_FEATURES)})"
)

STORED_FOREST_IMPORTANCE = f"""
WITH tree_nodes AS ({_NODES}),
splits AS (
    SELECT p.tree_id, p.feature, l.cover * r.cover / p.cover * (l.node_value - r.node_value) ** 2 AS gain
    FROM tree_nodes p
    JOIN tree_nodes l ON l.tree_id = p.tree_id AND l.node_no = p.left_node
    JOIN tree_nodes r ON r.tree_id = p.tree_id AND r.node_no = p.right_node
),
shares AS (
    SELECT country, feature, coalesce(sum(gain), 0) / nullif(sum(sum(gain)) OVER (PARTITION BY tree_id), 0) AS share
    FROM (SELECT country, tree_id, unnest({DEFAULT_CONFIG.features}) AS feature FROM forest_trees)
    LEFT JOIN splits USING (tree_id, feature) GROUP BY country, tree_id, feature
)
SELECT country, feature, coalesce(avg(share), 0) AS importance FROM shares GROUP BY ALL
"""
