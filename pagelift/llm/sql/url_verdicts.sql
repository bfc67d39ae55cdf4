WITH urls AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
), rules(is_fallback, verdict, host_glob, path_glob) AS (
    VALUES (false, 'allow', 'org', '/'), (false, 'block', 'example.org', '/es/'),
           (false, 'block', 'example.org', '/en/1'), (false, 'allow', 'com', '/fr/'), (false, 'block', 'com', '/de/'),
           (true, 'block', '*casino*', ''), (true, 'block', '*porn*', ''), (true, 'block', '*xxx*', ''),
           (true, 'block', '*viagra*', ''), (true, 'block', '*cheap*pills*', ''), (true, 'block', '*', '*/wp-admin/'),
           (true, 'block', '*', '*/login$'), (true, 'block', '*', '*.exe$'), (true, 'block', '*', '*.zip$')
)
SELECT page_id, host, path,
       IF(NOT is_fallback, host_glob || path_glob, NULL) AS rule,
       coalesce(verdict, 'allow') AS verdict,
       IF(is_fallback, host_glob || path_glob, NULL) AS fallback_rule
FROM urls LEFT JOIN rules
  ON ('.' || host) GLOB ('*.' || host_glob)
 AND path GLOB IF(path_glob LIKE '%$', rtrim(path_glob, '$'), path_glob || '*')
QUALIFY row_number() OVER (
    PARTITION BY row_no
    ORDER BY is_fallback, length(host_glob || path_glob) DESC, rules.verdict DESC, host_glob || path_glob
) = 1
