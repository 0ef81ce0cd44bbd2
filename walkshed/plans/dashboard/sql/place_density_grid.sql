SELECT cells_per_degree, floor(longitude * cells_per_degree)::BIGINT AS cell_x,
       floor(latitude * cells_per_degree)::BIGINT AS cell_y,
       count(DISTINCT place_id) AS place_count,
       count(DISTINCT place_id) FILTER (is_gym) AS gym_count
FROM {{flat_places}}, unnest([1, 8, 64]::BIGINT[]) grids (cells_per_degree)
WHERE is_located
GROUP BY ALL
