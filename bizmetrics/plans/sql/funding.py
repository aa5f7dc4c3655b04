"""DuckDB statements of the startup funding reports, over the raw funding tables."""

# Rounds with flags, known unrepeated rounds, normalised companies and company totals.
BASE = """
r AS (
  SELECT round_id, company_id, funded_at, lower(trim(round_type)) AS round_type,
         CASE WHEN raised_amount > 0 THEN raised_amount END AS raised,
         company_id IN (SELECT company_id FROM companies) AS known_company,
         row_number() OVER (PARTITION BY company_id, funded_at, lower(trim(round_type)), raised_amount
                            ORDER BY round_id) > 1 AS repeated
  FROM funding_rounds),
rc AS (SELECT * FROM r WHERE known_company AND NOT repeated),
c AS (SELECT company_id, name, coalesce(nullif(lower(trim(category_code)), ''), 'unknown') AS category,
             coalesce(nullif(upper(trim(country_code)), ''), 'unknown') AS country,
             lower(trim(status)) AS status, founded_at, closed_at FROM companies),
t AS (SELECT company_id, sum(raised) AS total, count(*) AS rounds FROM rc GROUP BY company_id),
ct AS (SELECT c.*, t.total, coalesce(t.rounds, 0) AS rounds FROM c LEFT JOIN t USING (company_id))
"""

KNOWN = "('operating', 'acquired', 'closed', 'ipo')"


def _wilson(viable: str, known: str) -> str:
    p = f"({viable} / {known})"
    return (f"CASE WHEN {known} > 0 THEN ({p} + 1.96*1.96/(2*{known}) - 1.96 * sqrt({p}*(1-{p})/{known} "
            f"+ 1.96*1.96/(4*{known}*{known}))) / (1 + 1.96*1.96/{known}) END")


FUNDING_LOAD_SQL = f"WITH {BASE} SELECT * FROM r"

FUNDING_DYNAMICS_SQL = f"""WITH {BASE},
y AS (SELECT CAST(year(funded_at) AS INTEGER) AS year, count(*) AS rounds, count(raised) AS disclosed,
             coalesce(sum(raised), 0) AS total, quantile_cont(raised, 0.5) AS median_round
      FROM rc WHERE funded_at IS NOT NULL GROUP BY 1),
g AS (SELECT CAST(unnest(range(min(year), max(year) + 1)) AS INTEGER) AS year FROM y),
f AS (SELECT g.year, CAST(coalesce(rounds, 0) AS BIGINT) rounds, CAST(coalesce(disclosed, 0) AS BIGINT) disclosed,
             coalesce(total, 0) total, median_round FROM g LEFT JOIN y USING (year))
SELECT *, sum(total) OVER (ORDER BY year) AS running_total,
       total / nullif(lag(total) OVER (ORDER BY year), 0) - 1 AS growth
FROM f"""

FUNDING_STRUCTURE_SQL = f"""WITH {BASE},
g AS (SELECT CAST(year(funded_at) AS INTEGER) AS year, round_type, count(*) AS rounds,
             coalesce(sum(raised), 0) AS total FROM rc WHERE funded_at IS NOT NULL GROUP BY 1, 2)
SELECT *, rounds / sum(rounds) OVER (PARTITION BY year) AS round_share,
       total / nullif(sum(total) OVER (PARTITION BY year), 0) AS money_share
FROM g"""

TOP_STARTUPS_BY_CATEGORY_SQL = f"""WITH {BASE},
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY total DESC, company_id) AS INTEGER) AS rank
      FROM ct WHERE total IS NOT NULL)
SELECT category, rank, company_id, name, total, CAST(rounds AS BIGINT) AS rounds FROM k WHERE rank <= 3"""

STARTUP_VIABILITY_SQL = f"""WITH {BASE},
v AS (SELECT category, count(CASE WHEN status IN {KNOWN} THEN 1 END) AS known,
             count(CASE WHEN status IN {KNOWN} AND status <> 'closed' THEN 1 END) AS viable,
             count(CASE WHEN status IS NULL OR status NOT IN {KNOWN} THEN 1 END) AS unknown
      FROM c GROUP BY category)
SELECT *, viable / nullif(known, 0) AS viable_share, {_wilson('viable', 'known')} AS wilson_low FROM v"""

OPTIMAL_STARTUP_VALUE_SQL = f"""WITH {BASE},
b AS (SELECT *, CAST(CASE WHEN total < 1000000 THEN 0 WHEN total < 2000000 THEN 1 WHEN total < 3000000 THEN 2
                          WHEN total < 4000000 THEN 3 ELSE 4 END AS INTEGER) AS band
      FROM ct WHERE total IS NOT NULL AND status IN {KNOWN}),
v AS (SELECT category, band, count(*) AS known, count(CASE WHEN status <> 'closed' THEN 1 END) AS viable
      FROM b GROUP BY 1, 2),
w AS (SELECT *, {_wilson('viable', 'known')} AS wilson_low FROM v),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY wilson_low DESC, band) rn
                        FROM w) x WHERE rn = 1),
q AS (SELECT category, band, quantile_cont(total, 0.25) q1, quantile_cont(total, 0.5) median,
             quantile_cont(total, 0.75) q3 FROM b WHERE status <> 'closed' GROUP BY 1, 2)
SELECT best.category, best.band, best.known, best.viable, best.wilson_low, q.q1, q.median, q.q3
FROM best LEFT JOIN q USING (category, band)"""

FUNDING_BY_COUNTRY_SQL = f"""WITH {BASE},
g AS (SELECT country, count(*) AS companies, count(total) AS funded, coalesce(sum(total), 0) AS total_raised,
             quantile_cont(total, 0.5) AS median_total FROM ct GROUP BY country)
SELECT *, total_raised / nullif(sum(total_raised) OVER (), 0) AS share_of_money FROM g"""

FUNDING_STRATEGY_REPORT_SQL = f"""WITH {BASE}
SELECT category, count(*) AS companies, count(total) AS funded, coalesce(sum(total), 0) AS total_raised,
       quantile_cont(total, 0.5) AS median_total,
       count(CASE WHEN status = 'closed' THEN 1 END) / nullif(count(CASE WHEN status IN {KNOWN} THEN 1 END), 0)
         AS closed_share
FROM ct GROUP BY category"""

COMPANY_LIFETIME_SQL = f"""WITH {BASE},
l AS (SELECT category, date_diff('day', founded_at, closed_at) / 365.25 AS years FROM c
      WHERE status = 'closed' AND founded_at IS NOT NULL AND closed_at IS NOT NULL AND closed_at >= founded_at)
SELECT category, count(*) AS closed, avg(years) AS mean_years, quantile_cont(years, 0.5) AS median_years,
       count(CASE WHEN years < 2 THEN 1 END) AS under_two
FROM l GROUP BY category"""

ACQUISITION_PRICES_SQL = """
SELECT coalesce(lower(trim(term_code)), 'unknown') AS term, count(*) AS acquisitions,
       count(CASE WHEN price_amount > 0 THEN 1 END) AS disclosed,
       count(CASE WHEN price_amount = 0 THEN 1 END) AS zero_price,
       quantile_cont(CASE WHEN price_amount > 0 THEN price_amount END, 0.5) AS median_price,
       coalesce(sum(CASE WHEN price_amount > 0 THEN price_amount END), 0) AS total_price
FROM acquisitions GROUP BY 1"""

ULTIMATE_ACQUIRER_SQL = """
WITH RECURSIVE o AS (
  SELECT node, owner FROM (
    SELECT acquired_company_id AS node, acquiring_company_id AS owner,
           row_number() OVER (PARTITION BY acquired_company_id
                              ORDER BY acquired_at DESC NULLS LAST, acquisition_id DESC) AS rn
    FROM acquisitions) x WHERE rn = 1),
walk(start, cur, steps, path) AS (
  SELECT node, owner, 1, [node] FROM o
  UNION ALL
  SELECT w.start, o.owner, w.steps + 1, list_append(w.path, w.cur)
  FROM walk w JOIN o ON o.node = w.cur
  WHERE NOT list_contains(w.path, w.cur)),
last AS (SELECT start, arg_max(cur, steps) AS cur, max(steps) AS steps FROM walk GROUP BY start)
SELECT start AS company_id,
       CASE WHEN cur NOT IN (SELECT node FROM o) THEN cur END AS ultimate_id,
       CAST(CASE WHEN cur NOT IN (SELECT node FROM o) THEN steps END AS INTEGER) AS steps,
       cur IN (SELECT node FROM o) AS in_cycle
FROM last"""

ORACLES = {
    "funding_load": FUNDING_LOAD_SQL,
    "funding_dynamics": FUNDING_DYNAMICS_SQL,
    "funding_structure": FUNDING_STRUCTURE_SQL,
    "top_startups_by_category": TOP_STARTUPS_BY_CATEGORY_SQL,
    "startup_viability": STARTUP_VIABILITY_SQL,
    "optimal_startup_value": OPTIMAL_STARTUP_VALUE_SQL,
    "funding_by_country": FUNDING_BY_COUNTRY_SQL,
    "funding_strategy_report": FUNDING_STRATEGY_REPORT_SQL,
    "company_lifetime": COMPANY_LIFETIME_SQL,
    "acquisition_prices": ACQUISITION_PRICES_SQL,
    "ultimate_acquirer": ULTIMATE_ACQUIRER_SQL,
}
