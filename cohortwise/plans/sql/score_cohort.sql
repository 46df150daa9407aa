WITH RECURSIVE subjects AS (SELECT patient_id AS id, * FROM patients),
prepared AS MATERIALIZED $term_values,
walk AS (
    SELECT id, tree_no, node_no FROM subjects, tree_nodes WHERE node_no = 1
    UNION ALL
    SELECT id, tree_no, 2 * node_no + (term_value > threshold)::INT
    FROM walk JOIN tree_nodes USING (tree_no, node_no) JOIN prepared USING (id, term)
),
scores AS (
    SELECT id, 'linear' AS model_name, p FROM $linear_scores
    UNION ALL
    SELECT id, 'trees', 1 / (1 + exp(-sum(leaf_value))) FROM walk JOIN tree_nodes USING (tree_no, node_no) WHERE is_leaf
    GROUP BY id
)
SELECT id AS patient_id, model_name, p, (p >= 0.5)::INT AS predicted,
    if(p >= 0.5, 'Good Outcome', 'Poor Outcome') AS decision
FROM scores
