WITH RECURSIVE nodes AS (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
    FROM model_trees
),
walks AS (
    SELECT owner, part, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS node
    FROM records GROUP BY owner, part
    UNION ALL
    SELECT owner, part, tree_id, if(value <= threshold, left_node, right_node)
    FROM walks JOIN nodes USING (tree_id, node) JOIN records USING (owner, part, feature)
)
SELECT owner, part, exp(sum(leaf_value) FILTER (feature IS NULL)) AS forecast
FROM walks JOIN nodes USING (tree_id, node)
GROUP BY owner, part
