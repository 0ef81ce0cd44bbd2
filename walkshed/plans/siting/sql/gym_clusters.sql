WITH members AS (SELECT place_id AS id FROM {{gym_directory}}), links AS MATERIALIZED (
    SELECT place_id AS a, other_id AS b FROM {{gym_gym_distances}} WHERE meters <= 804
)
SELECT id AS place_id, group_id AS cluster_id, count(*) OVER (PARTITION BY group_id) AS cluster_size
FROM {{linked_groups}}
