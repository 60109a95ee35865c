-- Each fetch with its rate. Spans may be nested one deep.
WITH visible AS (
    SELECT *, regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g') AS markup FROM rate_pages
), marked AS (
    SELECT *, regexp_extract(markup,
        $$(?s)<(?i:span)\s(?:[^>]*\s)?(?i:class)=["'](?:[^"']*\s)?text-success(?:\s[^"']*)?["'][^>]*>$$
        || '(?i:<span[^>]*>.*?</span>|.)*?</(?i:span)>') AS element
    FROM visible
)
SELECT fetch_id, fetched_at,
    trim(replace(regexp_replace(element, '<[^>]*>|,', '', 'g'), '&nbsp;', ' '), E' \t\r\n' || chr(160)) AS figure,
    CASE WHEN http_status < 400 AND ${is_number} THEN try_cast(figure AS DECIMAL(12, 4)) END AS rate,
    CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'fetch_failed'
        WHEN coalesce(element, '') = '' THEN 'no_element'
        WHEN rate IS NULL THEN 'not_a_number'
        ELSE 'ok' END AS outcome
FROM marked
