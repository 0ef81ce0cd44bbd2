SELECT DISTINCT place_id, display_name, basic_category, primary_category, address, phone, website,
       operating_status, confidence_score, longitude, latitude, gym_type
FROM {{flat_places}}
WHERE is_gym
