"""DuckDB statements of the reports on users' visits, over the raw sessions and orders."""

from .marketing import BASE

# Every order beside each of its visits, which is what the reports avoid.
VISITS = f"""{BASE},
vi AS (SELECT user_id, session_start, coalesce(channel, 'unknown') AS channel FROM s),
ov2 AS (SELECT p.order_id, revenue, channel,
               row_number() OVER (PARTITION BY order_id ORDER BY session_start) AS nth,
               row_number() OVER (PARTITION BY order_id ORDER BY session_start DESC) AS nth_last,
               count(session_start) OVER (PARTITION BY order_id) AS visits
        FROM p LEFT JOIN vi ON vi.user_id = p.user_id AND session_start <= ordered_at)"""

CHANNEL_ATTRIBUTION_SQL = f"""WITH {VISITS}
SELECT coalesce(channel, 'unknown') AS channel,
       count(*) FILTER (WHERE nth = 1) AS first_orders, coalesce(sum(revenue) FILTER (WHERE nth = 1), 0) AS first_revenue,
       count(*) FILTER (WHERE nth_last = 1) AS last_orders, coalesce(sum(revenue) FILTER (WHERE nth_last = 1), 0) AS last_revenue,
       sum(1 / greatest(visits, 1)) AS even_orders, sum(revenue / greatest(visits, 1)) AS even_revenue
FROM ov2 GROUP BY 1"""

REACTIVATED_USERS_SQL = f"""WITH {VISITS},
a AS (SELECT CAST(date_trunc('month', session_start) AS DATE) AS month, channel, count(DISTINCT user_id) AS active_users
      FROM vi GROUP BY 1, 2),
d AS (SELECT user_id, CAST(session_start AS DATE) AS day, arg_min(channel, session_start) AS channel FROM vi GROUP BY 1, 2),
r AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, channel, count(*) AS n FROM d
      WHERE NOT EXISTS (SELECT 1 FROM d e WHERE e.user_id = d.user_id AND e.day < d.day AND e.day >= d.day - 30)
        AND EXISTS (SELECT 1 FROM d e WHERE e.user_id = d.user_id AND e.day < d.day - 30) GROUP BY 1, 2)
SELECT month, channel, active_users, coalesce(n, 0) AS reactivated_users, coalesce(n, 0) / active_users AS share
FROM a LEFT JOIN r USING (month, channel)"""

ORACLES = {
    "channel_attribution": CHANNEL_ATTRIBUTION_SQL,
    "reactivated_users": REACTIVATED_USERS_SQL,
}
