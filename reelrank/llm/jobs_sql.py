"""DuckDB SQL equivalents of the corpus jobs that can be expressed entirely in SQL."""

from reelrank.llm.jobs import BLOCKED_HOST_WORDS

URL_VERDICTS_SQL = f"""
WITH rules(verdict, domain, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
located AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts,
        translate(parts['host'], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        parts['path'] AS path,
        list_has_any(regexp_split_to_array(host, '[^a-z]+'), {BLOCKED_HOST_WORDS}) AS listed
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, if(listed, 'block', 'allow')) AS verdict, listed
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""
