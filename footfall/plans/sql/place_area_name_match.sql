WITH tokenized AS (
    SELECT name, list_distinct([t FOR t IN regexp_extract_all(lower(name), '[\pL\pN]+')
                                IF t NOT IN ('지구', '거리', '광장', '공원', '시장')]) AS tokens
    FROM (SELECT display_name AS name FROM dim_place UNION SELECT area_name FROM dim_area)
), best AS (
    SELECT p.name AS display_name, area_id, area_name,
           len(list_intersect(p.tokens, a.tokens)) / len(list_distinct(p.tokens || a.tokens)) AS score
    FROM tokenized p, dim_area JOIN tokenized a ON a.name = area_name
    WHERE len(p.tokens) > 0 AND score >= 0.3
    QUALIFY row_number() OVER (PARTITION BY p.name ORDER BY score DESC, area_id) = 1
)
SELECT DISTINCT place_id, display_name, area_id, area_name, score
FROM dim_place LEFT JOIN best USING (display_name)
WHERE place_id IS NOT NULL AND display_name IS NOT NULL
