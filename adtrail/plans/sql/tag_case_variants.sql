WITH tags AS (
    SELECT 'source' AS kind, source AS raw FROM sessions
    UNION ALL SELECT 'medium', medium FROM sessions
    UNION ALL SELECT 'campaign', campaign FROM sessions
    UNION ALL SELECT 'source', utm_source FROM vk_ads
    UNION ALL SELECT 'medium', utm_medium FROM vk_ads
    UNION ALL SELECT 'campaign', utm_campaign FROM vk_ads
    UNION ALL SELECT 'source', utm_source FROM ya_ads
    UNION ALL SELECT 'medium', utm_medium FROM ya_ads
    UNION ALL SELECT 'campaign', utm_campaign FROM ya_ads
)
SELECT kind, lower(trim(raw, ' ')) AS folded, list_sort(list(DISTINCT raw)) AS variants, count(*) AS rows
FROM tags WHERE raw IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT raw) >= 2
