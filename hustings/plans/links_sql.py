"""DuckDB reference queries for the expected output of the link jobs."""

from hustings.plans.common_sql import (
    DOMAIN,
    LATEST_POSTS,
    MENTIONS,
    TAGGED_POSTS,
    TOP_POSTS,
    integer_field,
    mentions_in,
    records_in,
    snapshots_in,
    total,
    utc,
)

LINK_DOMAINS = (
    f"SELECT url, {DOMAIN} AS domain, count(*) AS posts FROM submissions GROUP BY url"
)

DOMAIN_COUNTS = f"""
SELECT *, sum(n) OVER (PARTITION BY domain)::BIGINT AS domain_total,
       row_number() OVER (ORDER BY entity DESC, n DESC, domain NULLS LAST) AS position
FROM (SELECT entity, {DOMAIN} AS domain, count(*) AS n FROM {MENTIONS} GROUP BY ALL)"""

REPORTED_DOMAIN_COUNTS = f"""
SELECT *, row_number() OVER (ORDER BY entity DESC NULLS LAST, n DESC, domain NULLS LAST) AS position
FROM (SELECT entity, {DOMAIN} AS domain, count(*) AS n FROM {TAGGED_POSTS} GROUP BY ALL)"""

TOP_POST_DOMAINS = f"""
SELECT *, sum(n) OVER (PARTITION BY domain)::BIGINT AS domain_total
FROM (SELECT entity, {DOMAIN} AS domain, count(*) AS n FROM {mentions_in(TOP_POSTS)} GROUP BY ALL)"""

_SNAPSHOT_COUNTS = f"""(
    SELECT run_id, step, last_step, record->>'ID' AS entity, record->>'domain' AS domain,
           {integer_field("count")} AS links
    FROM {records_in("domain_snapshots")} WHERE links IS NOT NULL)"""

LATEST_DOMAIN_TOTALS = f"""
SELECT run_id, domain, {total("links")} AS n FROM {_SNAPSHOT_COUNTS} WHERE step = last_step GROUP BY ALL"""

DOMAIN_CHANGES = f"""
WITH counts AS (
    SELECT run_id, step, entity, domain, {total("links")} AS links FROM {_SNAPSHOT_COUNTS}
    WHERE entity IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT run_id, step, entity, domain
    FROM {snapshots_in("domain_snapshots")} JOIN (SELECT DISTINCT run_id, entity, domain FROM counts) USING (run_id))
SELECT g.*, coalesce(links, 0) AS n,
       n - lag(n, 1, 0) OVER (PARTITION BY g.run_id, g.entity, g.domain ORDER BY g.step) AS delta
FROM grid g LEFT JOIN counts c
  ON c.run_id = g.run_id AND c.step = g.step AND c.entity = g.entity AND c.domain IS NOT DISTINCT FROM g.domain
QUALIFY delta <> 0"""

_LINKING_MENTIONS = (
    f"(SELECT *, {DOMAIN} AS domain FROM {MENTIONS} WHERE domain IS NOT NULL)"
)

EXACT_DOMAIN_SHARES = f"""
SELECT entity, domain, count(*) AS n, sum(count(*)) OVER (PARTITION BY entity)::BIGINT AS total
FROM {_LINKING_MENTIONS} GROUP BY entity, domain"""

DOMAIN_LIFT = f"""
SELECT entity, domain, posts,
       (posts / sum(posts) OVER (PARTITION BY entity))
           / (sum(posts) OVER (PARTITION BY domain) / sum(posts) OVER ()) AS lift,
       median_upvotes
FROM (SELECT entity, domain, count(*) AS posts, median(score::DOUBLE) AS median_upvotes
      FROM {_LINKING_MENTIONS} GROUP BY ALL)
QUALIFY posts >= 3"""

LINK_SPREAD = f"""
SELECT url, count(*) AS posts, count(DISTINCT community) AS communities,
       first(post_id ORDER BY created_at, post_id) AS first_post_id,
       first(community ORDER BY created_at, post_id) AS first_community, {utc("min(created_at)")} AS first_at,
       (epoch_us(max(created_at)) - epoch_us(min(created_at))) // 1000000 AS span_seconds, {total("score")} AS upvotes
FROM {LATEST_POSTS} WHERE contains(url, 'http://') OR contains(url, 'https://') GROUP BY url HAVING count(*) >= 2"""

CROSSPOST_ROOTS = f"""
WITH RECURSIVE posts AS {LATEST_POSTS},
walk(post_id, reached, visited) AS (
    SELECT post_id, parent_id, [post_id] FROM posts WHERE parent_id IS NOT NULL
    UNION ALL
    SELECT w.post_id, p.parent_id, list_append(visited, reached) FROM walk w JOIN posts p ON p.post_id = reached
    WHERE p.parent_id IS NOT NULL AND NOT list_contains(visited, reached)),
ends AS (SELECT * FROM walk QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY post_id))
SELECT e.post_id,
       CASE WHEN p.post_id IS NULL THEN 'missing' WHEN p.parent_id IS NULL THEN 'resolved' ELSE 'cycle' END AS status,
       CASE WHEN status = 'resolved' THEN reached END AS root_id,
       CASE WHEN status = 'resolved' THEN len(visited)::INT END AS depth,
       CASE WHEN status = 'resolved' THEN {DOMAIN} END AS domain
FROM ends e LEFT JOIN posts p ON p.post_id = reached"""
