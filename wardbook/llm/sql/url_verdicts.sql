WITH rules(verdict, host, path) AS (
  VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
    ('allow', 'org', '/fr/')),
sites(site) AS (
  VALUES ('ads-track.example.com'), ('adult-x.example.net'), ('casino-win.example.com'),
    ('cheap-pills.example.com'), ('free-bets.example.com'), ('spam-farm.example.com')),
addresses AS (
  SELECT page_id,
    translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages)
SELECT page_id, a.host, a.path, r.host || r.path AS rule,
  coalesce(r.verdict, CASE WHEN site IS NULL THEN 'allow' ELSE 'block' END) AS verdict,
  site AS blocklist_entry
FROM addresses a
LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
LEFT JOIN sites ON ends_with('.' || regexp_replace(a.host, '^.*@|\.?(:\d*)?$', '', 'g'), '.' || site)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
