SELECT census_block_group,
       if(status = 'valid', longitude, NULL) AS longitude,
       if(status = 'valid', latitude, NULL) AS latitude
FROM {{measured_boundaries}}
