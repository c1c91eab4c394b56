WITH u AS (
  SELECT page_id, url,
    replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', '') AS h,
    replace(replace(url, 'http://', ''), 'https://', '') AS p
  FROM pages
)
SELECT page_id,
  split_part(split_part(h, '/', 1), '?', 1) AS url_host,
  CASE WHEN strpos(p, '/') > 0 THEN split_part(substr(p, strpos(p, '/') + 1), '?', 1)
       WHEN strpos(p, '?') > 0 THEN ''
       ELSE p END AS url_path,
  CASE WHEN strpos(url, 'id=') > 0 THEN nullif(split_part(substr(url, strpos(url, 'id=') + 3), '&', 1), '') END AS url_id
FROM u
