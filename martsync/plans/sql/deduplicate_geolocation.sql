SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state, updated_at, min(batch_id) AS batch_id FROM (
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state, coalesce(date_trunc('second', updated_at), (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) AS updated_at, batch_id
FROM geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL AND batch_id IS NOT NULL
) GROUP BY ALL
