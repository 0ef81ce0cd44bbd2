WITH listings AS {{flat_places}}
SELECT * FROM {{repeated_listings}}
