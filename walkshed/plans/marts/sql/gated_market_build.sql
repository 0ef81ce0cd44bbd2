-- Only the checks that source rows can fail are spelled out.
WITH areas AS (
    SELECT market_id, census_block_group, longitude
    FROM area_boundaries
    JOIN markets USING (state, county)
    JOIN {{area_centroids}} USING (census_block_group)
), people AS {{demographics_staging}}, points AS {{market_places}}, model_rows AS (
    SELECT market_id, 'boundaries' AS model, census_block_group AS id, longitude IS NULL AS lacking
    FROM areas
    UNION ALL
    SELECT market_id, 'demographics', census_block_group, total_population IS NULL
    FROM (SELECT DISTINCT * FROM areas) JOIN people USING (census_block_group)
    UNION ALL
    SELECT market_id, 'places', place_id, false FROM points
    UNION ALL
    SELECT market_id, 'gyms', place_id, display_name IS NULL FROM points WHERE is_gym
    UNION ALL
    SELECT market_id, unnest(if(market_id IN (SELECT market_id FROM points WHERE is_gym),
                                ['demand', 'mart'], ['demand'])),
           census_block_group, longitude IS NULL
    FROM areas JOIN people USING (census_block_group)
    WHERE total_population > 0
), models (model, upstream) AS (
    VALUES ('boundaries', []), ('demographics', []), ('places', []), ('gyms', ['places']),
           ('demand', ['boundaries', 'demographics']),
           ('mart', ['boundaries', 'demographics', 'places', 'gyms', 'demand'])
), outcomes AS (
    SELECT market_id, model, upstream, count(id) AS size,
           (count(id) > count(DISTINCT id))::BIGINT + (count(*) FILTER (lacking) > 0)::BIGINT
               AS faults
    FROM markets CROSS JOIN models LEFT JOIN model_rows USING (market_id, model)
    GROUP BY ALL
), gated AS (
    SELECT *, list_has_any(upstream, list(if(faults > 0, model, '')) OVER (PARTITION BY market_id))
              AS skipped
    FROM outcomes
)
SELECT market_id, model, if(skipped, 'skipped', if(faults > 0, 'failed', 'passed')) AS status,
       if(skipped, NULL, size) AS row_count, if(skipped, NULL, faults) AS failed_checks
FROM gated
