WITH shown AS {{shown_areas}}, point_pairs AS (
    SELECT own.census_block_group, own.longitude, own.latitude,
           other.longitude AS lon2, other.latitude AS lat2, other.opportunity_score
    FROM shown own, shown other
), neighbourhoods AS (
    SELECT census_block_group, count(*) AS k, avg(opportunity_score) AS neighbourhood_mean
    FROM {{measured_pairs}}
    WHERE meters <= 1609
    GROUP BY census_block_group
), overall AS (
    SELECT count(*) AS n, avg(opportunity_score) AS m, stddev_pop(opportunity_score) AS s,
           count(DISTINCT opportunity_score) > 1 AS varies
    FROM shown
)
SELECT census_block_group, k AS neighbourhood_areas, neighbourhood_mean,
       CASE WHEN varies AND k < n
            THEN k * (neighbourhood_mean - m) / (s * sqrt(k * (n - k) / (n - 1))) END AS z_score,
       CASE WHEN z_score >= 1.96 THEN 'hot' WHEN z_score <= -1.96 THEN 'cold'
            ELSE 'neither' END AS spot
FROM neighbourhoods, overall
