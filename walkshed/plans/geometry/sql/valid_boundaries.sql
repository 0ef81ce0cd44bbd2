-- The boundaries that can be used.
SELECT * FROM {{measured_boundaries}} WHERE status = 'valid'
