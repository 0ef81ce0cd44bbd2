SELECT DISTINCT market_id, place_id, place_name, basic_category, operating_status,
       longitude, latitude
FROM {{market_places}}
