"""DuckDB statements of the reports for investors, over the raw funding tables."""

from .funding import BASE, KNOWN, ORACLES as FUNDING

STARTUP_SURVIVAL_SQL = f"""WITH {BASE},
z AS (SELECT max(greatest(founded_at, closed_at)) AS as_of FROM c),
l AS (SELECT category, status = 'closed' AS ended,
             CASE WHEN status = 'closed' THEN closed_at ELSE as_of END - founded_at AS age_days
      FROM c, z WHERE status IN {KNOWN} AND founded_at IS NOT NULL),
e AS (SELECT category, age_days, count(*) AS closed FROM l WHERE ended AND age_days >= 0 GROUP BY 1, 2),
k AS (SELECT e.*, (SELECT count(*) FROM l WHERE l.category = e.category AND l.age_days >= e.age_days) AS at_risk FROM e)
SELECT category, CAST(age_days AS INTEGER) AS age_days, at_risk, closed,
       (SELECT CASE WHEN bool_or(b.closed = b.at_risk) THEN 0
                    ELSE exp(sum(ln(1 - CASE WHEN b.closed = b.at_risk THEN 0 ELSE b.closed / b.at_risk END))) END
        FROM k b WHERE b.category = k.category AND b.age_days <= k.age_days) AS survival
FROM k"""

INVESTMENT_SHORTLIST_SQL = f"""WITH {BASE},
best AS ({FUNDING["optimal_startup_value"]}),
d AS (SELECT company_id, max(funded_at) AS last_funded_at FROM rc GROUP BY 1)
SELECT company_id, name, ct.category, best.band, best.wilson_low, total, rounds, last_funded_at
FROM ct JOIN best ON best.category = ct.category AND best.band = CASE
  WHEN total < 1000000 THEN 0 WHEN total < 2000000 THEN 1 WHEN total < 3000000 THEN 2 WHEN total < 4000000 THEN 3 ELSE 4 END
LEFT JOIN d USING (company_id) WHERE status = 'operating' AND total IS NOT NULL"""

EXIT_MULTIPLES_SQL = f"""WITH {BASE},
x AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY acquired_company_id ORDER BY acquired_at NULLS LAST, acquisition_id) AS nth
      FROM acquisitions) a WHERE nth = 1),
m AS (SELECT c.category, x.price_amount AS price,
             (SELECT sum(raised) FROM rc WHERE rc.company_id = c.company_id AND coalesce(rc.funded_at <= x.acquired_at, true)) AS raised
      FROM x JOIN c ON c.company_id = x.acquired_company_id),
y AS (SELECT category, CASE WHEN price > 0 AND raised > 0 THEN price / raised END AS multiple FROM m)
SELECT category, count(*) AS exits, count(multiple) AS priced, quantile_cont(multiple, 0.5) AS median_multiple,
       count(*) FILTER (WHERE multiple > 1) AS gains, count(*) FILTER (WHERE multiple > 1) / nullif(count(multiple), 0) AS gain_share
FROM y GROUP BY 1"""

FUNDING_STAGE_PROGRESSION_SQL = f"""WITH {BASE},
g AS (SELECT company_id, funded_at, list_position(['seed', 'series-a', 'series-b', 'series-c+'], round_type) AS stage
      FROM rc WHERE funded_at IS NOT NULL),
z AS (SELECT max(funded_at) AS as_of FROM g),
e AS (SELECT company_id, stage, min(funded_at) AS entry FROM g WHERE stage BETWEEN 1 AND 3 GROUP BY 1, 2),
a AS (SELECT e.*, as_of - entry >= 1095 AS observed,
             EXISTS (SELECT 1 FROM g WHERE g.company_id = e.company_id AND g.stage > e.stage
                     AND g.funded_at - entry BETWEEN 1 AND 1095) AS later FROM e, z)
SELECT ['seed', 'series-a', 'series-b'][stage] AS stage, CAST(year(entry) AS INTEGER) AS year, count(*) AS entered,
       count(*) FILTER (WHERE observed) AS observed, count(*) FILTER (WHERE observed AND later) AS advanced,
       count(*) FILTER (WHERE observed AND later) / nullif(count(*) FILTER (WHERE observed), 0) AS share
FROM a GROUP BY 1, 2"""

ORACLES = {
}
