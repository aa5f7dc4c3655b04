"""DuckDB statements of the game shop reports, over the raw game tables."""

VALID = "(SELECT * FROM item_purchases WHERE amount IS NOT NULL AND amount > 0)"

GAME_DATE = r"""coalesce(
  CASE WHEN regexp_full_match(trim(purchase_date), '\d{4}-\d{2}-\d{2}') THEN try_cast(trim(purchase_date) AS DATE) END,
  CASE WHEN regexp_full_match(trim(purchase_date), '\d{2}\.\d{2}\.\d{4}')
       THEN CAST(try_strptime(trim(purchase_date), '%d.%m.%Y') AS DATE) END)"""

PAYER_SHARE_SQL = """
SELECT CAST(grouping(race, server) AS INTEGER) AS level, race, server, count(*) AS players,
       count(CASE WHEN payer = 1 THEN 1 END) AS payers,
       count(CASE WHEN payer = 1 THEN 1 END) / count(*) AS payer_share
FROM gamers GROUP BY ROLLUP (race, server)"""

_SPEND = f"(SELECT player_id, count(*) AS purchases, sum(amount) AS amount FROM {VALID} v GROUP BY player_id)"

BUYER_PROFILE_SQL = f"""
SELECT race, payer, count(*) AS players, count(s.purchases) AS buyers,
       CAST(coalesce(sum(s.purchases), 0) AS BIGINT) AS purchases, coalesce(sum(s.amount), 0) AS amount,
       sum(s.purchases) / nullif(count(s.purchases), 0) AS purchases_per_buyer,
       sum(s.amount) / nullif(count(s.purchases), 0) AS amount_per_buyer,
       coalesce(sum(s.amount), 0) / count(*) AS amount_per_player
FROM gamers g LEFT JOIN {_SPEND} s USING (player_id)
GROUP BY race, payer"""

TOP_BUYER_GROUPS_SQL = f"""
WITH g AS (
  SELECT race, char_class, CAST(coalesce(sum(s.purchases), 0) AS BIGINT) AS purchases
  FROM gamers LEFT JOIN {_SPEND} s USING (player_id) GROUP BY race, char_class),
r AS (SELECT *, purchases / sum(purchases) OVER () AS share,
             CAST(rank() OVER (ORDER BY purchases DESC) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE rank <= 3"""

GAME_MONETISATION_REPORT_SQL = f"""
SELECT race, count(*) AS players, count(CASE WHEN payer = 1 THEN 1 END) AS payers,
       count(CASE WHEN payer = 1 THEN 1 END) / count(*) AS payer_share,
       count(s.purchases) AS buyers, count(s.purchases) / count(*) AS buyer_share,
       count(CASE WHEN s.purchases IS NOT NULL AND payer = 1 THEN 1 END) / nullif(count(s.purchases), 0)
         AS paying_buyer_share,
       CAST(coalesce(sum(s.purchases), 0) AS BIGINT) AS purchases, coalesce(sum(s.amount), 0) AS amount,
       sum(s.purchases) / nullif(count(s.purchases), 0) AS purchases_per_buyer,
       sum(s.amount) / nullif(count(s.purchases), 0) AS amount_per_buyer
FROM gamers LEFT JOIN {_SPEND} s USING (player_id)
GROUP BY race"""

PLAYER_SPEND_DISTRIBUTION_SQL = f"""
WITH b AS (SELECT g.payer, s.purchases FROM gamers g JOIN {_SPEND} s USING (player_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY payer ORDER BY purchases DESC) AS rn,
             count(*) OVER (PARTITION BY payer) AS n FROM b)
SELECT payer, count(*) AS buyers, avg(purchases) AS mean_purchases,
       quantile_cont(purchases, 0.5) AS median_purchases, quantile_cont(purchases, 0.9) AS p90_purchases,
       CAST(max(purchases) AS BIGINT) AS max_purchases,
       sum(CASE WHEN rn <= ceil(0.1 * n) THEN purchases ELSE 0 END) / sum(purchases) AS top_decile_share
FROM r GROUP BY payer"""

ITEM_SALES_STRUCTURE_SQL = f"""
WITH per AS (SELECT item_code, count(*) sales, sum(amount) amount, count(DISTINCT player_id) buyers
             FROM {VALID} v GROUP BY item_code),
tot AS (SELECT count(*) s, sum(amount) a, count(DISTINCT player_id) b FROM {VALID} v),
ids AS (SELECT item_code FROM game_items UNION SELECT item_code FROM per)
SELECT ids.item_code, i.item_name, CAST(coalesce(per.sales, 0) AS BIGINT) AS sales,
       coalesce(per.amount, 0) AS amount, CAST(coalesce(per.buyers, 0) AS BIGINT) AS buyers,
       coalesce(per.sales, 0) / nullif(tot.s, 0) AS sales_share,
       coalesce(per.amount, 0) / nullif(tot.a, 0) AS amount_share,
       coalesce(per.buyers, 0) / nullif(tot.b, 0) AS buyer_share
FROM ids LEFT JOIN game_items i USING (item_code) LEFT JOIN per USING (item_code) CROSS JOIN tot"""

ITEM_CATEGORY_STRUCTURE_SQL = f"""
WITH p AS (SELECT g.payer, coalesce(i.category, 'unknown') AS category, v.amount, v.player_id
           FROM {VALID} v JOIN gamers g USING (player_id) LEFT JOIN game_items i USING (item_code)),
c AS (SELECT payer, category, count(*) AS purchases, sum(amount) AS amount,
             count(DISTINCT player_id) AS buyers FROM p GROUP BY payer, category)
SELECT *, purchases / sum(purchases) OVER (PARTITION BY payer) AS purchase_share FROM c"""

PURCHASE_ITEM_LOOKUP_SQL = """
SELECT p.transaction_id, p.item_code, i.item_name, i.category, i.item_code IS NOT NULL AS matched
FROM item_purchases p LEFT JOIN game_items i USING (item_code)"""

PURCHASE_ANOMALIES_SQL = f"""
WITH q AS (SELECT item_code, quantile_cont(amount, 0.25) q1, quantile_cont(amount, 0.75) q3
           FROM {VALID} v GROUP BY item_code),
f AS (SELECT item_code, q1 - 1.5 * (q3 - q1) lo, q3 + 1.5 * (q3 - q1) hi FROM q),
r AS (SELECT p.transaction_id, p.item_code, p.amount,
             CASE WHEN p.amount IS NULL THEN 'missing' WHEN p.amount <= 0 THEN 'non_positive'
                  WHEN p.amount < f.lo THEN 'low' WHEN p.amount > f.hi THEN 'high' END AS reason,
             f.lo, f.hi
      FROM item_purchases p LEFT JOIN f USING (item_code))
SELECT transaction_id, item_code, amount, reason,
       CASE WHEN reason IN ('low', 'high') THEN lo END AS fence_low,
       CASE WHEN reason IN ('low', 'high') THEN hi END AS fence_high
FROM r WHERE reason IS NOT NULL"""

GAME_DAILY_SALES_SQL = f"""
WITH v AS (SELECT *, {GAME_DATE} AS day FROM {VALID} x),
d AS (SELECT day, count(*) purchases, count(DISTINCT player_id) buyers, sum(amount) amount,
             count(seller_id) traded FROM v WHERE day IS NOT NULL GROUP BY day),
grid AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT grid.day, CAST(coalesce(purchases, 0) AS BIGINT) AS purchases, CAST(coalesce(buyers, 0) AS BIGINT) AS buyers,
       coalesce(amount, 0) AS amount, traded / nullif(purchases, 0) AS player_trade_share
FROM grid LEFT JOIN d USING (day)"""

GAME_DB_LOAD_SQL = f"""
SELECT p.transaction_id, p.player_id, p.item_code, {GAME_DATE} AS purchased_on,
       CASE WHEN regexp_full_match(p.purchase_time, '([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d')
            THEN ({GAME_DATE}) + CAST(p.purchase_time AS TIME) END AS purchased_at,
       p.amount, p.seller_id IS NOT NULL AS from_player,
       p.player_id IN (SELECT player_id FROM gamers) AS known_player,
       p.item_code IN (SELECT item_code FROM game_items) AS known_item
FROM item_purchases p WHERE {GAME_DATE} IS NOT NULL"""

STREAMING_PURCHASE_ALERTS_SQL = """
SELECT transaction_id, player_id, item_code, amount, reason FROM (
  SELECT p.*, CASE WHEN amount IS NULL THEN 'missing' WHEN amount <= 0 THEN 'non_positive'
                   WHEN amount > 100000 THEN 'extreme'
                   WHEN item_code NOT IN (SELECT item_code FROM game_items) THEN 'unknown_item' END AS reason
  FROM item_purchases p) WHERE reason IS NOT NULL"""

# Every buyer's pairs of items, which is what the report avoids.
ITEM_COMPANIONS_SQL = f"""
WITH b AS (SELECT DISTINCT item_code, player_id FROM {VALID} x),
n AS (SELECT item_code, count(*) AS buyers FROM b GROUP BY 1),
c AS (SELECT x.item_code, y.item_code AS companion_code, count(*) AS common_buyers
      FROM b x JOIN b y ON x.player_id = y.player_id AND x.item_code <> y.item_code GROUP BY 1, 2),
s AS (SELECT c.*, common_buyers / (p.buyers + q.buyers - common_buyers) AS similarity
      FROM c JOIN n p ON p.item_code = c.item_code JOIN n q ON q.item_code = companion_code),
r AS (SELECT *, row_number() OVER (PARTITION BY item_code ORDER BY similarity DESC, companion_code) AS rank FROM s)
SELECT item_code, CAST(rank AS INTEGER) AS rank, companion_code, common_buyers, similarity FROM r WHERE rank <= 3"""

SELLER_PRICE_SPREAD_SQL = f"""
WITH v AS (SELECT * FROM {VALID} x),
p AS (SELECT item_code, count(seller_id) AS player_sales, count(*) - count(seller_id) AS shop_sales,
             quantile_cont(amount, 0.5) FILTER (WHERE seller_id IS NOT NULL) AS player_price,
             quantile_cont(amount, 0.5) FILTER (WHERE seller_id IS NULL) AS shop_price FROM v GROUP BY 1),
d AS (SELECT item_code, count(*) FILTER (WHERE seller_id IS NOT NULL AND amount > shop_price) AS dearer
      FROM v JOIN p USING (item_code) GROUP BY 1)
SELECT p.item_code, item_name, player_sales, shop_sales, player_price, shop_price, player_price / shop_price - 1 AS spread,
       CASE WHEN player_sales > 0 AND shop_sales > 0 THEN dearer / player_sales END AS dearer_share
FROM p JOIN d USING (item_code) LEFT JOIN game_items USING (item_code)"""

ORACLES = {
    "item_companions": ITEM_COMPANIONS_SQL,
    "seller_price_spread": SELLER_PRICE_SPREAD_SQL,
    "payer_share": PAYER_SHARE_SQL,
    "buyer_profile": BUYER_PROFILE_SQL,
    "top_buyer_groups": TOP_BUYER_GROUPS_SQL,
    "game_monetisation_report": GAME_MONETISATION_REPORT_SQL,
    "player_spend_distribution": PLAYER_SPEND_DISTRIBUTION_SQL,
    "item_sales_structure": ITEM_SALES_STRUCTURE_SQL,
    "item_category_structure": ITEM_CATEGORY_STRUCTURE_SQL,
    "purchase_item_lookup": PURCHASE_ITEM_LOOKUP_SQL,
    "purchase_anomalies": PURCHASE_ANOMALIES_SQL,
    "game_daily_sales": GAME_DAILY_SALES_SQL,
    "game_db_load": GAME_DB_LOAD_SQL,
    "streaming_purchase_alerts": STREAMING_PURCHASE_ALERTS_SQL,
}
