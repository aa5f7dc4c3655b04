"""DuckDB statements of the marketing, experiment and streaming reports."""

# Merged sessions, current and paid orders, daily costs and user profiles.
BASE = """
v AS (SELECT user_id, session_start, session_end, received_at,
             nullif(lower(trim(region)), '') AS region, nullif(lower(trim(device)), '') AS device,
             nullif(lower(trim(channel)), '') AS channel FROM site_visits),
s AS (SELECT user_id, session_start, max(session_end) AS session_end, max(region) AS region,
             max(device) AS device, max(channel) AS channel, max(received_at) AS received_at,
             min(received_at) AS first_received_at, count(*) AS copies
      FROM v GROUP BY user_id, session_start),
ov AS (SELECT order_id, count(DISTINCT updated_at) AS versions FROM web_orders GROUP BY order_id),
o AS (SELECT x.*, ov.versions FROM (
        SELECT order_id, user_id, ordered_at, revenue, lower(trim(status)) AS status, updated_at,
               row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, revenue DESC NULLS LAST,
                                  lower(trim(status)) DESC, user_id DESC, ordered_at DESC) AS rn
        FROM web_orders) x JOIN ov USING (order_id) WHERE rn = 1),
p AS (SELECT order_id, user_id, ordered_at, revenue FROM o WHERE status = 'paid' AND revenue IS NOT NULL),
k AS (SELECT campaign_id, day, max(nullif(lower(trim(channel)), '')) AS channel,
             max(coalesce(costs, 0)) AS costs FROM ad_costs GROUP BY campaign_id, day),
cd AS (SELECT channel, day, sum(costs) AS spend FROM k GROUP BY channel, day),
fs AS (SELECT user_id, session_start AS first_ts, CAST(session_start AS DATE) AS first_day,
              coalesce(channel, 'unknown') AS channel, coalesce(device, 'unknown') AS device,
              coalesce(region, 'unknown') AS region
       FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY session_start) AS rn FROM s) y
       WHERE rn = 1),
b AS (SELECT user_id, min(ordered_at) AS first_order_ts FROM p GROUP BY user_id),
nu AS (SELECT channel, first_day, count(*) AS n FROM fs GROUP BY channel, first_day),
uc AS (SELECT nu.channel, nu.first_day, coalesce(cd.spend / nu.n, 0) AS acquisition_cost
       FROM nu LEFT JOIN cd ON cd.channel = nu.channel AND cd.day = nu.first_day),
pr AS (SELECT fs.user_id, fs.first_ts, fs.first_day, fs.channel, fs.device, fs.region,
              b.first_order_ts IS NOT NULL AS payer, b.first_order_ts, uc.acquisition_cost
       FROM fs LEFT JOIN b USING (user_id) LEFT JOIN uc USING (channel, first_day)),
stop_day AS (SELECT CAST(max(session_start) AS DATE) AS as_of FROM site_visits),
mature AS (SELECT pr.* FROM pr, stop_day WHERE first_day <= as_of - 13),
r14 AS (SELECT m.user_id, sum(p.revenue) AS rev FROM mature m JOIN p USING (user_id)
        WHERE p.ordered_at < CAST(m.first_day + 14 AS TIMESTAMP) GROUP BY m.user_id),
mu AS (SELECT m.*, coalesce(r14.rev, 0) AS revenue14, r14.rev IS NOT NULL AS converted
       FROM mature m LEFT JOIN r14 USING (user_id))
"""

MONTH = "CAST(date_trunc('month', {0}) AS DATE)"
MI = "(year({0}) * 12 + month({0}))"

USER_PROFILES_SQL = f"WITH {BASE} SELECT * FROM pr"

MARKETING_LOAD_SQL = f"""WITH {BASE},
d AS (SELECT *, CAST(trunc((epoch_us(session_end) - epoch_us(session_start)) / 1000000.0) AS BIGINT) AS duration_s
      FROM s)
SELECT user_id, session_start, session_end, duration_s, region, device, channel, received_at, copies,
       coalesce(duration_s >= 0, false) AS valid
FROM d"""

ORDERS_CHANGE_MERGE_SQL = f"""WITH {BASE}
SELECT order_id, user_id, ordered_at, revenue, status, updated_at, versions,
       CASE WHEN status = 'paid' AND revenue IS NOT NULL THEN revenue ELSE 0 END AS paid_revenue
FROM o"""

CHANNEL_CAC_SQL = f"""WITH {BASE},
sp AS (SELECT channel, {MONTH.format('day')} AS month, sum(costs) AS spend FROM k GROUP BY 1, 2),
nw AS (SELECT channel, {MONTH.format('first_day')} AS month, count(*) AS new_users FROM pr GROUP BY 1, 2)
SELECT coalesce(nw.channel, sp.channel) AS channel, coalesce(nw.month, sp.month) AS month,
       coalesce(spend, 0) AS spend, CAST(coalesce(new_users, 0) AS BIGINT) AS new_users,
       coalesce(spend, 0) / nullif(new_users, 0) AS cac
FROM nw FULL JOIN sp ON nw.channel = sp.channel AND nw.month = sp.month"""


def _ltv(by: str) -> str:
    keys = f"{by}, " if by else ""
    on = f"{by}, " if by else ""
    return f"""WITH {BASE},
coh AS (SELECT {keys}{MONTH.format('first_day')} AS cohort, count(*) AS users, sum(acquisition_cost) AS spend
        FROM pr GROUP BY ALL),
grid AS (SELECT coh.*, CAST(a AS INTEGER) AS age FROM coh, range(0, 6) t(a), stop_day
         WHERE cohort + to_months(CAST(a AS INTEGER)) <= as_of),
rev AS (SELECT {', '.join(f'pr.{x}' for x in [by] if x) + (', ' if by else '')}{MONTH.format('pr.first_day')} AS cohort,
               CAST({MI.format('p.ordered_at')} - {MI.format('pr.first_day')} AS INTEGER) AS age,
               sum(p.revenue) AS revenue
        FROM p JOIN pr USING (user_id) GROUP BY ALL),
l AS (SELECT grid.*, coalesce(rev.revenue, 0) AS revenue FROM grid LEFT JOIN rev USING ({on}cohort, age)),
c AS (SELECT *, sum(revenue) OVER (PARTITION BY {keys}cohort ORDER BY age) AS cum_revenue FROM l)
"""


COHORT_LTV_SQL = _ltv("") + "SELECT cohort, age, users, revenue, cum_revenue, cum_revenue / users AS ltv FROM c"

COHORT_ROI_SQL = _ltv("channel") + """,
ro AS (SELECT *, cum_revenue / users AS ltv, (cum_revenue - spend) / nullif(spend, 0) AS roi FROM c)
SELECT channel, cohort, age, users, spend, cum_revenue, ltv, roi,
       CAST(min(CASE WHEN roi >= 0 THEN age END) OVER (PARTITION BY channel, cohort) AS INTEGER) AS payback_age
FROM ro"""

RETENTION_SQL = f"""WITH {BASE},
coh AS (SELECT {MONTH.format('first_day')} AS cohort, count(*) AS users FROM pr GROUP BY 1),
grid AS (SELECT coh.*, CAST(a AS INTEGER) AS age FROM coh, range(0, 6) t(a), stop_day
         WHERE cohort + to_months(CAST(a AS INTEGER)) <= as_of),
am AS (SELECT DISTINCT user_id, {MI.format('session_start')} AS mi FROM s),
act AS (SELECT {MONTH.format('pr.first_day')} AS cohort, CAST(am.mi - {MI.format('pr.first_day')} AS INTEGER) AS age,
               count(*) AS active FROM am JOIN pr USING (user_id) GROUP BY 1, 2)
SELECT grid.cohort, grid.age, grid.users, CAST(coalesce(active, 0) AS BIGINT) AS active,
       coalesce(active, 0) / users AS retention
FROM grid LEFT JOIN act USING (cohort, age)"""

ROI_DYNAMICS_SQL = f"""WITH {BASE},
g AS (SELECT channel, CAST(first_day - CAST(isodow(first_day) - 1 AS INTEGER) AS DATE) AS week_start,
             count(*) AS users, avg(acquisition_cost) AS cac, sum(revenue14) / count(*) AS ltv
      FROM mu GROUP BY 1, 2)
SELECT *, (ltv - cac) / nullif(cac, 0) AS roi FROM g"""


def _by_dimension(aggs: str) -> str:
    parts = [f"SELECT '{d}' AS dimension, {d} AS value, {aggs} FROM mu GROUP BY {d}"
             for d in ("channel", "device", "region")]
    return "\nUNION ALL\n".join(parts)


PAYER_CONVERSION_BY_DIMENSION_SQL = f"""WITH {BASE}
SELECT *, converted / users AS conversion FROM (
{_by_dimension("count(*) AS users, count(CASE WHEN converted THEN 1 END) AS converted")}) x"""

LTV_ROI_BY_DIMENSION_SQL = f"""WITH {BASE}
SELECT dimension, value, users, ltv, cac, (ltv - cac) / nullif(cac, 0) AS roi FROM (
{_by_dimension("count(*) AS users, sum(revenue14) / count(*) AS ltv, avg(acquisition_cost) AS cac")}) x"""

RETENTION_BY_PAYER_SQL = f"""WITH {BASE},
sz AS (SELECT payer, count(*) AS users FROM mature GROUP BY payer),
grid AS (SELECT sz.*, CAST(a AS INTEGER) AS age FROM sz, range(0, 14) t(a)),
ad AS (SELECT DISTINCT user_id, CAST(session_start AS DATE) AS day FROM s),
act AS (SELECT m.payer, CAST(date_diff('day', m.first_day, ad.day) AS INTEGER) AS age, count(*) AS active
        FROM ad JOIN mature m USING (user_id)
        WHERE date_diff('day', m.first_day, ad.day) BETWEEN 0 AND 13 GROUP BY 1, 2)
SELECT grid.payer, grid.age, grid.users, CAST(coalesce(active, 0) AS BIGINT) AS active,
       coalesce(active, 0) / users AS retention
FROM grid LEFT JOIN act USING (payer, age)"""

ACTIVE_USERS_SQL = """
WITH ud AS (SELECT DISTINCT user_id, CAST(session_start AS DATE) AS day FROM site_visits),
d AS (SELECT day, count(*) AS dau FROM ud GROUP BY day),
w AS (SELECT CAST(day - CAST(isodow(day) - 1 AS INTEGER) AS DATE) AS wk, count(DISTINCT user_id) AS wau FROM ud GROUP BY 1),
m AS (SELECT CAST(date_trunc('month', day) AS DATE) AS mo, count(DISTINCT user_id) AS mau FROM ud GROUP BY 1)
SELECT d.day, d.dau, w.wau, m.mau, d.dau / m.mau AS sticky
FROM d JOIN w ON w.wk = CAST(d.day - CAST(isodow(d.day) - 1 AS INTEGER) AS DATE)
       JOIN m ON m.mo = CAST(date_trunc('month', d.day) AS DATE)"""

CONVERSION_FUNNEL_SQL = f"""WITH {BASE},
rep AS (SELECT s.user_id, min(s.session_start) AS repeat_ts, any_value(pr.first_ts) AS first_ts
        FROM s JOIN pr USING (user_id)
        WHERE s.session_start > pr.first_ts AND s.session_start <= pr.first_ts + INTERVAL 14 DAY
        GROUP BY s.user_id),
ord AS (SELECT DISTINCT p.user_id FROM p JOIN rep USING (user_id)
        WHERE p.ordered_at > rep.repeat_ts AND p.ordered_at <= rep.first_ts + INTERVAL 14 DAY),
c AS (SELECT 1 AS step, 'first_visit' AS step_name, (SELECT count(*) FROM pr) AS n
      UNION ALL SELECT 2, 'repeat_visit', (SELECT count(*) FROM rep)
      UNION ALL SELECT 3, 'order', (SELECT count(*) FROM ord))
SELECT CAST(step AS INTEGER) AS step, step_name, CAST(n AS BIGINT) AS users,
       CASE WHEN step = 1 THEN 1.0 ELSE n / nullif(lag(n) OVER (ORDER BY step), 0) END AS step_conversion,
       n / nullif(first_value(n) OVER (ORDER BY step), 0) AS overall_conversion
FROM c"""

SESSION_DURATION_STATS_SQL = f"""WITH {BASE},
d AS (SELECT coalesce(device, 'unknown') AS device,
             CAST(trunc((epoch_us(session_end) - epoch_us(session_start)) / 1000000.0) AS BIGINT) AS dur FROM s)
SELECT device, count(*) AS sessions, count(CASE WHEN dur IS NULL OR dur < 0 THEN 1 END) AS invalid,
       avg(CASE WHEN dur >= 0 THEN dur END) AS mean_s, quantile_cont(CASE WHEN dur >= 0 THEN dur END, 0.5) AS median_s,
       quantile_cont(CASE WHEN dur >= 0 THEN dur END, 0.95) AS p95_s
FROM d GROUP BY device"""

ECOMMERCE_KPIS_SQL = f"""WITH {BASE}
SELECT {MONTH.format('CAST(ordered_at AS DATE)')} AS month, sum(revenue) AS revenue, count(*) AS orders,
       count(DISTINCT user_id) AS buyers, sum(revenue) / count(*) AS aov,
       count(*) / count(DISTINCT user_id) AS orders_per_buyer, sum(revenue) / count(DISTINCT user_id) AS revenue_per_buyer
FROM p GROUP BY 1"""

_ORDERS_CHANNEL = """oc AS (SELECT p.*, coalesce(pr.channel, 'unknown') AS channel FROM p LEFT JOIN pr USING (user_id))"""

KPI_MART_SQL = f"""WITH {BASE}, {_ORDERS_CHANNEL},
om AS (SELECT *, {MONTH.format('CAST(ordered_at AS DATE)')} AS month FROM oc)
SELECT CAST(grouping(month, channel) AS INTEGER) AS level, month, channel, sum(revenue) AS revenue,
       count(*) AS orders, count(DISTINCT user_id) AS buyers, sum(revenue) / count(*) AS aov
FROM om GROUP BY GROUPING SETS ((month, channel), (month), (channel), ())"""

REVENUE_TIME_SERIES_SQL = f"""WITH {BASE}, {_ORDERS_CHANNEL},
d AS (SELECT CAST(ordered_at AS DATE) AS day, channel, count(*) AS orders, sum(revenue) AS revenue FROM oc GROUP BY 1, 2),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
grid AS (SELECT days.day, c.channel FROM days, (SELECT DISTINCT channel FROM d) c),
f AS (SELECT grid.day, grid.channel, CAST(coalesce(orders, 0) AS BIGINT) AS orders, coalesce(revenue, 0) AS revenue
      FROM grid LEFT JOIN d USING (day, channel))
SELECT *, sum(revenue) OVER (PARTITION BY channel ORDER BY day) AS running_revenue FROM f"""

CHANNEL_EFFECTIVENESS_SQL = f"""WITH {BASE},
ur AS (SELECT user_id, sum(revenue) AS rev FROM p GROUP BY user_id),
u AS (SELECT pr.channel, count(*) AS users, count(CASE WHEN payer THEN 1 END) AS payers,
             coalesce(sum(ur.rev), 0) AS revenue FROM pr LEFT JOIN ur USING (user_id) GROUP BY pr.channel),
sp AS (SELECT channel, sum(costs) AS spend FROM k GROUP BY channel),
j AS (SELECT coalesce(u.channel, sp.channel) AS channel, CAST(coalesce(users, 0) AS BIGINT) AS users,
             CAST(coalesce(payers, 0) AS BIGINT) AS payers, coalesce(revenue, 0) AS revenue,
             coalesce(spend, 0) AS spend FROM u FULL JOIN sp ON u.channel = sp.channel),
m AS (SELECT *, payers / nullif(users, 0) AS conversion, spend / nullif(users, 0) AS cac,
             (revenue - spend) / nullif(spend, 0) AS roi FROM j)
SELECT channel, users, payers, conversion, revenue, spend, cac, roi,
       CAST(CASE WHEN roi IS NOT NULL THEN rank() OVER (ORDER BY roi DESC NULLS LAST) END AS INTEGER) AS roi_rank
FROM m"""

COST_DYNAMICS_SQL = f"""WITH {BASE},
kw AS (SELECT *, CAST(day - CAST(isodow(day) - 1 AS INTEGER) AS DATE) AS week_start FROM k),
wk AS (SELECT channel, week_start, sum(costs) AS spend, count(DISTINCT campaign_id) AS campaigns FROM kw GROUP BY 1, 2),
weeks AS (SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start FROM kw),
grid AS (SELECT c.channel, weeks.week_start FROM weeks, (SELECT DISTINCT channel FROM kw) c),
f AS (SELECT grid.channel, grid.week_start, coalesce(spend, 0) AS spend, CAST(coalesce(campaigns, 0) AS BIGINT) AS campaigns
      FROM grid LEFT JOIN wk USING (channel, week_start))
SELECT *, spend / nullif(lag(spend) OVER (PARTITION BY channel ORDER BY week_start), 0) - 1 AS change FROM f"""

MARKETING_DASHBOARD_SQL = f"""WITH {BASE}, {_ORDERS_CHANNEL},
nw AS (SELECT first_day AS day, channel, count(*) AS new_users FROM pr GROUP BY 1, 2),
ac AS (SELECT x.day, pr.channel, count(*) AS active_users
       FROM (SELECT DISTINCT user_id, CAST(session_start AS DATE) AS day FROM s) x JOIN pr USING (user_id) GROUP BY 1, 2),
od AS (SELECT CAST(ordered_at AS DATE) AS day, channel, count(*) AS orders, sum(revenue) AS revenue FROM oc GROUP BY 1, 2),
keys AS (SELECT day, channel FROM nw UNION SELECT day, channel FROM ac UNION SELECT day, channel FROM od
         UNION SELECT day, channel FROM cd),
f AS (SELECT keys.day, keys.channel, CAST(coalesce(new_users, 0) AS BIGINT) AS new_users,
             CAST(coalesce(active_users, 0) AS BIGINT) AS active_users, CAST(coalesce(orders, 0) AS BIGINT) AS orders,
             coalesce(revenue, 0) AS revenue, coalesce(spend, 0) AS spend
      FROM keys LEFT JOIN nw USING (day, channel) LEFT JOIN ac USING (day, channel)
                LEFT JOIN od USING (day, channel) LEFT JOIN cd USING (day, channel))
SELECT * FROM f WHERE new_users <> 0 OR active_users <> 0 OR orders <> 0 OR revenue <> 0 OR spend <> 0"""

# ---------------------------------------------------------------- experiments

UNITS = """,
u AS (SELECT user_id, count(*) AS sessions,
             count(CASE WHEN device IN ('iphone', 'android') THEN 1 END) AS m,
             count(CASE WHEN device IN ('pc', 'mac') THEN 1 END) AS d
      FROM s GROUP BY user_id HAVING m + d > 0),
rv AS (SELECT user_id, sum(revenue) AS rev FROM p GROUP BY user_id),
units AS (SELECT u.user_id, CASE WHEN d = 0 THEN 'mobile' WHEN m = 0 THEN 'desktop' ELSE 'overlap' END AS arm,
                 u.sessions, coalesce(rv.rev, 0) AS revenue, coalesce(rv.rev, 0) > 0 AS converted
          FROM u LEFT JOIN rv USING (user_id))
"""

EXPERIMENT_UNITS_SQL = f"WITH {BASE}{UNITS} SELECT * FROM units"

DEVICE_COMPARISON_SQL = f"""WITH {BASE}{UNITS},
a AS (SELECT arm, count(*) AS users, avg(revenue) AS mean_revenue, quantile_cont(revenue, 0.5) AS median_revenue,
             stddev_samp(revenue) AS sd_revenue, count(CASE WHEN converted THEN 1 END) / count(*) AS conversion
      FROM units WHERE arm IN ('mobile', 'desktop') GROUP BY arm),
d AS (SELECT max(CASE WHEN arm = 'mobile' THEN mean_revenue END) - max(CASE WHEN arm = 'desktop' THEN mean_revenue END) AS mean_diff,
             max(CASE WHEN arm = 'desktop' THEN mean_revenue END) AS mb FROM a)
SELECT a.*, d.mean_diff, d.mean_diff / nullif(d.mb, 0) AS lift FROM a, d"""

# ---------------------------------------------------------------- streaming results

VISITS_STREAM_INGEST_SQL = f"""WITH {BASE}
SELECT user_id, session_start, session_end, region, device, channel, first_received_at, copies FROM s"""

STREAMING_DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(session_start AS DATE) AS day, count(DISTINCT user_id) AS dau,
       count(DISTINCT (user_id, session_start)) AS sessions
FROM site_visits GROUP BY 1"""

LIVE_HOURLY_REVENUE_SQL = f"""WITH {BASE}
SELECT date_trunc('hour', ordered_at) AS hour, count(*) AS orders, sum(revenue) AS revenue FROM p GROUP BY 1"""

CHANNEL_PAYBACK_CURVE_SQL = f"""WITH roi_table AS ({COHORT_ROI_SQL}),
x AS (SELECT channel, age, count(*) AS cohorts, count(*) FILTER (WHERE payback_age <= age) AS paid_back
      FROM roi_table WHERE spend > 0 GROUP BY 1, 2)
SELECT *, paid_back / cohorts AS share FROM x"""

SPEND_RESPONSE_SCATTER_SQL = f"""WITH {BASE},
x AS (SELECT cd.channel, cd.day, spend, coalesce(n, 0) AS new_users
      FROM cd LEFT JOIN nu ON nu.channel = cd.channel AND nu.first_day = cd.day),
f AS (SELECT channel, min(spend) < max(spend) AS varies, min(new_users) < max(new_users) AS answers,
             corr(new_users, spend) AS r, regr_slope(new_users, spend) AS slope, regr_intercept(new_users, spend) AS intercept
      FROM x GROUP BY 1)
SELECT x.*, CASE WHEN varies AND answers THEN r END AS correlation, CASE WHEN varies THEN slope END AS slope,
       CASE WHEN varies THEN intercept END AS intercept FROM x JOIN f USING (channel)"""

ROBOT_TRAFFIC_SQL = f"""WITH x AS (
  SELECT user_id, coalesce(channel, 'unknown') AS channel, CASE WHEN valid THEN duration_s END AS d FROM ({MARKETING_LOAD_SQL}) m),
r AS (SELECT user_id FROM x GROUP BY 1 HAVING count(d) >= 100 AND quantile_cont(d, 0.5) < 10),
y AS (SELECT *, user_id IN (SELECT user_id FROM r) AS robot FROM x)
SELECT channel, count(*) AS sessions, count(*) FILTER (WHERE robot) AS robot_sessions,
       count(*) FILTER (WHERE robot) / count(*) AS robot_share, quantile_cont(CAST(d AS DOUBLE), 0.5) AS median_s,
       quantile_cont(CAST(d AS DOUBLE), 0.5) FILTER (WHERE NOT robot) AS human_median_s FROM y GROUP BY 1"""

BUYER_SEGMENTS_SQL = f"""WITH {BASE},
x AS (SELECT user_id, CAST(max(ordered_at) AS DATE) AS last_order, count(*) AS orders, round(sum(revenue), 2) AS revenue FROM p GROUP BY 1)
SELECT x.*, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score FROM x"""

DEVICE_EFFECT_ADJUSTED_SQL = f"""WITH {BASE}{UNITS},
wl AS (SELECT arm, pr.channel, pr.region, date_trunc('month', first_day) AS month, metric,
             CASE metric WHEN 'revenue' THEN revenue ELSE CAST(converted AS INTEGER) END AS x
      FROM units JOIN pr USING (user_id), (VALUES ('revenue'), ('conversion')) t(metric) WHERE arm IN ('mobile', 'desktop')),
wg AS (SELECT metric, channel, region, month, count(*) AS n,
             count(*) FILTER (WHERE arm = 'mobile') AS nm, count(*) FILTER (WHERE arm = 'desktop') AS nd,
             avg(x) FILTER (WHERE arm = 'mobile') - avg(x) FILTER (WHERE arm = 'desktop') AS effect,
             var_samp(x) FILTER (WHERE arm = 'mobile') AS vm, var_samp(x) FILTER (WHERE arm = 'desktop') AS vd
      FROM wl GROUP BY ALL),
wc AS (SELECT metric, sum(n) AS n_all, sum(n * effect) AS e, sum(n * n * (vm / nm + vd / nd)) AS v
      FROM wg WHERE nm >= 2 AND nd >= 2 GROUP BY 1),
w AS (SELECT metric, count(*) AS units, avg(x) FILTER (WHERE arm = 'mobile') - avg(x) FILTER (WHERE arm = 'desktop') AS plain_effect
      FROM wl GROUP BY 1)
SELECT metric, units, CAST(coalesce(n_all, 0) AS BIGINT) AS compared_units, plain_effect, e / n_all AS adjusted_effect, sqrt(v) / n_all AS std_error
FROM w LEFT JOIN wc USING (metric)"""

ORACLES = {
    "channel_payback_curve": CHANNEL_PAYBACK_CURVE_SQL,
    "spend_response_scatter": SPEND_RESPONSE_SCATTER_SQL,
    "robot_traffic": ROBOT_TRAFFIC_SQL,
    "buyer_segments": BUYER_SEGMENTS_SQL,
    "user_profiles": USER_PROFILES_SQL,
    "marketing_load": MARKETING_LOAD_SQL,
    "orders_change_merge": ORDERS_CHANGE_MERGE_SQL,
    "channel_cac": CHANNEL_CAC_SQL,
    "cohort_ltv": COHORT_LTV_SQL,
    "cohort_roi": COHORT_ROI_SQL,
    "retention": RETENTION_SQL,
    "roi_dynamics": ROI_DYNAMICS_SQL,
    "payer_conversion_by_dimension": PAYER_CONVERSION_BY_DIMENSION_SQL,
    "ltv_roi_by_dimension": LTV_ROI_BY_DIMENSION_SQL,
    "retention_by_payer": RETENTION_BY_PAYER_SQL,
    "active_users": ACTIVE_USERS_SQL,
    "conversion_funnel": CONVERSION_FUNNEL_SQL,
    "session_duration_stats": SESSION_DURATION_STATS_SQL,
    "ecommerce_kpis": ECOMMERCE_KPIS_SQL,
    "kpi_mart": KPI_MART_SQL,
    "revenue_time_series": REVENUE_TIME_SERIES_SQL,
    "channel_effectiveness": CHANNEL_EFFECTIVENESS_SQL,
    "cost_dynamics": COST_DYNAMICS_SQL,
    "marketing_dashboard": MARKETING_DASHBOARD_SQL,
    "visits_stream_ingest": VISITS_STREAM_INGEST_SQL,
    "streaming_daily_active_users": STREAMING_DAILY_ACTIVE_USERS_SQL,
    "live_hourly_revenue": LIVE_HOURLY_REVENUE_SQL,
}
