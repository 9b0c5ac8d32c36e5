-- uses: collection_targets
SELECT *, 'POST' AS method, 'https://places.example/v1/places:searchText' AS url,
       json_object('textQuery', name, 'languageCode', 'ko', 'regionCode', 'KR')::VARCHAR AS body,
       'places.id,places.displayName,places.formattedAddress,places.location,places.types,'
           || 'places.rating,places.userRatingCount' AS field_mask
FROM collection_targets
WHERE source = 'google_places'
UNION ALL
SELECT *, 'GET', 'http://city.example/{KEY}/json/citydata_ppltn/1/5/' || replace(url_encode(name), '%2F', '/'),
       NULL, NULL
FROM collection_targets
WHERE source = 'seoul_population'
