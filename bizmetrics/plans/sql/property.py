"""DuckDB statements of the property reports, over the raw ``flat_listings`` table.

They restate each report independently of the Spark code, so tests can
compare the two engines on the same tables.
"""

# Clean listings: validation, ceiling-height correction, locality
# normalisation, flat type and price per square metre.
CLEAN_LISTINGS = r"""
clean AS (
  SELECT listing_id, pub AS published_on, last_price, total_area,
         last_price / total_area AS price_per_m2, rooms,
         CASE WHEN studio OR rooms = 0 THEN 'studio' WHEN rooms = 1 THEN '1'
              WHEN rooms = 2 THEN '2' WHEN rooms = 3 THEN '3' ELSE '4+' END AS flat_type,
         CASE WHEN ch BETWEEN 2 AND 6 THEN ch END AS ceiling_height,
         floor, floors_total,
         nullif(regexp_replace(trim(regexp_replace(replace(lower(nfc_normalize(locality_name)), 'ё', 'е'),
                '\s+', ' ', 'g')),
                '^(поселок городского типа|садовое товарищество|коттеджный поселок|городской поселок|поселок|деревня|село) ',
                ''), '') AS locality,
         city_centers_nearest, days_exposition, living_area, kitchen_area
  FROM (
    SELECT *,
           CASE WHEN ceiling_height BETWEEN 20 AND 45 THEN ceiling_height / 10 ELSE ceiling_height END AS ch,
           CASE WHEN regexp_full_match(left(first_day_exposition, 10), '\d{4}-\d{2}-\d{2}')
                THEN try_cast(left(first_day_exposition, 10) AS DATE) END AS pub
    FROM flat_listings
  ) raw
  WHERE last_price > 0 AND total_area > 0 AND floor >= 1 AND pub IS NOT NULL
)
"""

BAND = """CASE WHEN city_centers_nearest IS NULL THEN NULL WHEN city_centers_nearest < 3000 THEN 0
     WHEN city_centers_nearest < 10000 THEN 1 WHEN city_centers_nearest < 20000 THEN 2 ELSE 3 END"""

LISTINGS_INGEST_SQL = f"""WITH {CLEAN_LISTINGS}
SELECT listing_id, published_on, last_price, total_area, price_per_m2, CAST(rooms AS INTEGER) rooms,
       flat_type, ceiling_height, CAST(floor AS INTEGER) floor, CAST(floors_total AS INTEGER) floors_total,
       locality, city_centers_nearest, days_exposition
FROM clean"""

PRICE_PER_M2_SQL = f"""WITH {CLEAN_LISTINGS}
SELECT listing_id, price_per_m2, living_area / total_area AS living_share,
       kitchen_area / total_area AS kitchen_share
FROM clean"""

LISTING_CALENDAR_SQL = f"""WITH {CLEAN_LISTINGS}
SELECT listing_id, published_on, CAST(year(published_on) AS INTEGER) AS year,
       CAST(quarter(published_on) AS INTEGER) AS quarter, CAST(month(published_on) AS INTEGER) AS month,
       CAST(published_on - CAST(isodow(published_on) - 1 AS INTEGER) AS DATE) AS week_start,
       CAST(isodow(published_on) AS INTEGER) AS iso_weekday
FROM clean"""

DISTANCE_BANDS_SQL = f"""WITH {CLEAN_LISTINGS}
SELECT listing_id, city_centers_nearest, band,
       CAST([NULL, 3000, 10000, 20000][band + 1] AS DOUBLE) AS band_low,
       CAST([3000, 10000, 20000, NULL][band + 1] AS DOUBLE) AS band_high
FROM (SELECT *, CAST({BAND} AS INTEGER) AS band FROM clean) b"""

FILL_MISSING_PARAMS_SQL = f"""WITH {CLEAN_LISTINGS},
grp AS (SELECT locality, quantile_cont(ceiling_height, 0.5) AS m FROM clean GROUP BY locality),
tot AS (SELECT quantile_cont(ceiling_height, 0.5) AS m FROM clean)
SELECT c.listing_id, coalesce(c.ceiling_height, g.m, t.m) AS ceiling_height,
       c.ceiling_height IS NULL AS filled
FROM clean c LEFT JOIN grp g ON c.locality IS NOT DISTINCT FROM g.locality CROSS JOIN tot t"""

TRIM_PRICE_OUTLIERS_SQL = f"""WITH {CLEAN_LISTINGS},
b AS (SELECT locality, quantile_cont(price_per_m2, 0.01) lo, quantile_cont(price_per_m2, 0.99) hi
      FROM clean GROUP BY locality)
SELECT c.listing_id, c.locality, c.price_per_m2
FROM clean c JOIN b ON c.locality IS NOT DISTINCT FROM b.locality
WHERE c.price_per_m2 BETWEEN b.lo AND b.hi"""

MARKET_VALUE_BY_TYPE_SQL = f"""WITH {CLEAN_LISTINGS}
SELECT flat_type, count(*) AS listings, avg(last_price) AS mean_price,
       quantile_cont(last_price, 0.25) AS q1_price, quantile_cont(last_price, 0.5) AS median_price,
       quantile_cont(last_price, 0.75) AS q3_price, quantile_cont(price_per_m2, 0.5) AS market_value
FROM clean GROUP BY flat_type"""

TYPICAL_FLAT_SQL = f"""WITH {CLEAN_LISTINGS},
r AS (SELECT locality, rooms, row_number() OVER (PARTITION BY locality ORDER BY count(*) DESC, rooms) rn
      FROM clean WHERE rooms IS NOT NULL GROUP BY locality, rooms),
f AS (SELECT locality, floors_total, row_number() OVER (PARTITION BY locality ORDER BY count(*) DESC, floors_total) rn
      FROM clean WHERE floors_total IS NOT NULL GROUP BY locality, floors_total),
m AS (SELECT locality, count(*) AS listings, quantile_cont(total_area, 0.5) AS median_area,
             quantile_cont(ceiling_height, 0.5) AS median_ceiling, quantile_cont(last_price, 0.5) AS median_price,
             quantile_cont(city_centers_nearest, 0.5) AS median_centre_distance
      FROM clean GROUP BY locality)
SELECT m.*, CAST(r.rooms AS INTEGER) AS mode_rooms, CAST(f.floors_total AS INTEGER) AS mode_floors_total
FROM m LEFT JOIN r ON m.locality IS NOT DISTINCT FROM r.locality AND r.rn = 1
       LEFT JOIN f ON m.locality IS NOT DISTINCT FROM f.locality AND f.rn = 1"""

DISTANCE_PROFILE_SQL = f"""WITH {CLEAN_LISTINGS},
g AS (SELECT CAST({BAND} AS INTEGER) AS band, count(*) AS listings,
             quantile_cont(last_price, 0.5) AS median_price, quantile_cont(price_per_m2, 0.5) AS median_price_per_m2,
             quantile_cont(total_area, 0.5) AS median_area
      FROM clean GROUP BY 1)
SELECT g.*, CASE WHEN band IS NOT NULL THEN median_price_per_m2 /
       (SELECT median_price_per_m2 FROM g WHERE band IS NOT NULL ORDER BY band LIMIT 1) END AS relative_price
FROM g"""

PRICE_HISTOGRAM_SQL = f"""WITH {CLEAN_LISTINGS},
r AS (SELECT min(price_per_m2) lo, max(price_per_m2) hi, (max(price_per_m2) - min(price_per_m2)) / 20 w,
             count(*) n FROM clean),
bins AS (SELECT CAST(CASE WHEN r.w > 0 THEN least(floor((c.price_per_m2 - r.lo) / r.w), 19) ELSE 0 END AS INTEGER) bin
         FROM clean c, r),
grid AS (SELECT CAST(b AS INTEGER) AS bin FROM r, range(0, CASE WHEN r.w > 0 THEN 20 ELSE 1 END) t(b) WHERE r.n > 0)
SELECT grid.bin, r.lo + grid.bin * r.w AS bin_low,
       CASE WHEN r.w > 0 THEN r.lo + (grid.bin + 1) * r.w ELSE r.lo END AS bin_high,
       count(bins.bin) AS listings, count(bins.bin) / r.n AS share
FROM grid CROSS JOIN r LEFT JOIN bins ON bins.bin = grid.bin
GROUP BY grid.bin, r.lo, r.w, r.n"""

PRICE_BOXPLOT_SQL = f"""WITH {CLEAN_LISTINGS},
q AS (SELECT flat_type, count(*) listings, quantile_cont(price_per_m2, 0.25) q1,
             quantile_cont(price_per_m2, 0.5) median, quantile_cont(price_per_m2, 0.75) q3
      FROM clean GROUP BY flat_type)
SELECT q.flat_type, q.listings, q.q1, q.median, q.q3,
       min(CASE WHEN v BETWEEN lo AND hi THEN v END) AS whisker_low,
       max(CASE WHEN v BETWEEN lo AND hi THEN v END) AS whisker_high,
       count(CASE WHEN v < lo OR v > hi THEN 1 END) AS outliers
FROM (SELECT q.*, q1 - 1.5 * (q3 - q1) lo, q3 + 1.5 * (q3 - q1) hi FROM q) q
JOIN (SELECT flat_type, price_per_m2 v FROM clean) c ON c.flat_type = q.flat_type
GROUP BY ALL"""

AREA_PRICE_SCATTER_SQL = f"""WITH {CLEAN_LISTINGS},
fit AS (SELECT covar_samp(total_area, last_price) cxy, var_samp(total_area) vx, var_samp(last_price) vy,
               avg(total_area) mx, avg(last_price) my, count(*) n FROM clean),
s AS (SELECT listing_id, total_area, last_price FROM clean ORDER BY md5(CAST(listing_id AS VARCHAR)), listing_id LIMIT 500)
SELECT s.listing_id, s.total_area, s.last_price,
       CASE WHEN n > 1 AND vx > 0 AND vy > 0 THEN cxy / sqrt(vx * vy) END AS correlation,
       CASE WHEN n > 1 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n > 1 AND vx > 0 THEN my - cxy / vx * mx END AS intercept
FROM s CROSS JOIN fit"""

PROPERTY_CUBE_SQL = f"""WITH {CLEAN_LISTINGS}
SELECT CAST(grouping(locality, flat_type, band) AS INTEGER) AS level, locality, flat_type, band,
       count(*) AS listings, quantile_cont(price_per_m2, 0.5) AS median_price_per_m2,
       quantile_cont(last_price, 0.5) AS median_price
FROM (SELECT *, CAST({BAND} AS INTEGER) AS band FROM clean) c
GROUP BY CUBE (locality, flat_type, band)"""

EXPOSURE_TIME_SQL = f"""WITH {CLEAN_LISTINGS},
f AS (SELECT quantile_cont(days_exposition, 0.25) q1, quantile_cont(days_exposition, 0.75) q3 FROM clean)
SELECT CAST(year(published_on) AS INTEGER) AS year, count(days_exposition) AS closed_listings,
       count(*) - count(days_exposition) AS open_listings, avg(days_exposition) AS mean_days,
       quantile_cont(days_exposition, 0.5) AS median_days, quantile_cont(days_exposition, 0.25) AS q1_days,
       quantile_cont(days_exposition, 0.75) AS q3_days,
       count(CASE WHEN days_exposition < f.q1 - 1.5 * (f.q3 - f.q1) THEN 1 END) AS quick,
       count(CASE WHEN days_exposition > f.q3 + 1.5 * (f.q3 - f.q1) THEN 1 END) AS slow
FROM clean CROSS JOIN f GROUP BY 1"""

PRICE_DRIVERS_SQL = f"""WITH {CLEAN_LISTINGS},
long AS (
  SELECT 'total_area' factor, CAST(total_area AS DOUBLE) x, last_price y FROM clean UNION ALL
  SELECT 'living_area', living_area, last_price FROM clean UNION ALL
  SELECT 'kitchen_area', kitchen_area, last_price FROM clean UNION ALL
  SELECT 'rooms', CAST(rooms AS DOUBLE), last_price FROM clean UNION ALL
  SELECT 'city_centers_nearest', city_centers_nearest, last_price FROM clean)
SELECT factor, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0
            THEN covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)) END AS correlation
FROM long WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY factor"""

FLOOR_POSITION_PRICES_SQL = f"""WITH {CLEAN_LISTINGS}
SELECT CASE WHEN floor = 1 THEN 'first' WHEN floor = floors_total THEN 'last'
            WHEN floors_total IS NOT NULL THEN 'other' ELSE 'unknown' END AS position,
       count(*) AS listings, avg(price_per_m2) AS mean_price_per_m2,
       quantile_cont(price_per_m2, 0.5) AS median_price_per_m2
FROM clean GROUP BY 1"""

LOCALITY_PRICE_RANKING_SQL = f"""WITH {CLEAN_LISTINGS},
g AS (SELECT locality, count(*) listings, avg(price_per_m2) mean_price_per_m2,
             quantile_cont(price_per_m2, 0.5) median_price_per_m2
      FROM clean WHERE locality IS NOT NULL GROUP BY locality),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY listings DESC, locality COLLATE "binary") AS INTEGER) size_rank FROM g)
SELECT locality, size_rank, listings, mean_price_per_m2, median_price_per_m2,
       CAST(row_number() OVER (ORDER BY mean_price_per_m2 DESC, size_rank) AS INTEGER) AS price_rank
FROM r WHERE size_rank <= 10"""

CENTER_PRICE_BY_KM_SQL = f"""WITH {CLEAN_LISTINGS},
city AS (SELECT locality FROM clean WHERE locality IS NOT NULL GROUP BY locality
         ORDER BY count(*) DESC, locality LIMIT 1)
SELECT CAST(floor(city_centers_nearest / 1000) AS INTEGER) AS km, count(*) AS listings,
       avg(price_per_m2) AS mean_price_per_m2, quantile_cont(last_price, 0.5) AS median_price
FROM clean WHERE locality = (SELECT locality FROM city) AND city_centers_nearest IS NOT NULL
GROUP BY 1"""

_PROFILE_COLUMNS = [
    "listing_id", "total_images", "last_price", "total_area", "first_day_exposition", "rooms",
    "ceiling_height", "floors_total", "living_area", "floor", "is_apartment", "studio", "open_plan",
    "kitchen_area", "balcony", "locality_name", "airports_nearest", "city_centers_nearest",
    "parks_around3000", "parks_nearest", "ponds_around3000", "ponds_nearest", "days_exposition",
]

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"(count(*) - count({c})) / count(*) AS null_share, count(DISTINCT {c}) AS distinct_values "
    f"FROM flat_listings"
    for c in _PROFILE_COLUMNS
)

LISTING_NORMALIZE_SQL = r"""
SELECT locality_name AS raw_name,
       nullif(regexp_replace(trim(regexp_replace(replace(lower(nfc_normalize(locality_name)), 'ё', 'е'),
              '\s+', ' ', 'g')),
              '^(поселок городского типа|садовое товарищество|коттеджный поселок|городской поселок|поселок|деревня|село) ',
              ''), '') AS locality,
       count(*) AS adverts
FROM flat_listings GROUP BY locality_name"""

LISTING_DEDUPE_SQL = f"""WITH {CLEAN_LISTINGS}
SELECT arg_min(listing_id, (published_on, listing_id)) AS kept_id, count(*) AS copies,
       min(published_on) AS first_published, max(published_on) AS last_published
FROM clean
GROUP BY locality, total_area, rooms, floor, floors_total, last_price, city_centers_nearest"""

PROPERTY_DASHBOARD_SQL = f"""WITH {CLEAN_LISTINGS},
g AS (SELECT locality, flat_type, count(*) AS listings, quantile_cont(last_price, 0.5) AS median_price,
             quantile_cont(price_per_m2, 0.5) AS median_price_per_m2, quantile_cont(total_area, 0.5) AS median_area,
             avg(days_exposition) AS mean_days_exposition
      FROM clean GROUP BY locality, flat_type)
SELECT *, listings / sum(listings) OVER (PARTITION BY locality) AS share_of_locality FROM g"""

OPEN_LISTING_APPRAISAL_SQL = f"""WITH {CLEAN_LISTINGS},
b AS (SELECT *, {BAND} AS band FROM clean),
m AS (SELECT locality, flat_type, band, count(*) AS n, quantile_cont(price_per_m2, 0.5) AS typical
      FROM b WHERE days_exposition IS NOT NULL GROUP BY 1, 2, 3)
SELECT listing_id, last_price AS asking_price, coalesce(n, 0) AS comparables, total_area * typical AS market_value,
       last_price / (total_area * typical) - 1 AS deviation
FROM b LEFT JOIN m ON m.locality IS NOT DISTINCT FROM b.locality AND m.flat_type = b.flat_type AND m.band IS NOT DISTINCT FROM b.band
WHERE days_exposition IS NULL"""

ORACLES = {
    "open_listing_appraisal": OPEN_LISTING_APPRAISAL_SQL,
    "listings_ingest": LISTINGS_INGEST_SQL,
    "listings_upsert": LISTINGS_INGEST_SQL,
    "price_per_m2": PRICE_PER_M2_SQL,
    "listing_calendar": LISTING_CALENDAR_SQL,
    "distance_bands": DISTANCE_BANDS_SQL,
    "fill_missing_params": FILL_MISSING_PARAMS_SQL,
    "trim_price_outliers": TRIM_PRICE_OUTLIERS_SQL,
    "market_value_by_type": MARKET_VALUE_BY_TYPE_SQL,
    "typical_flat": TYPICAL_FLAT_SQL,
    "distance_profile": DISTANCE_PROFILE_SQL,
    "price_histogram": PRICE_HISTOGRAM_SQL,
    "price_boxplot": PRICE_BOXPLOT_SQL,
    "area_price_scatter": AREA_PRICE_SCATTER_SQL,
    "property_cube": PROPERTY_CUBE_SQL,
    "exposure_time": EXPOSURE_TIME_SQL,
    "price_drivers": PRICE_DRIVERS_SQL,
    "floor_position_prices": FLOOR_POSITION_PRICES_SQL,
    "locality_price_ranking": LOCALITY_PRICE_RANKING_SQL,
    "center_price_by_km": CENTER_PRICE_BY_KM_SQL,
    "column_profile": COLUMN_PROFILE_SQL,
    "listing_normalize": LISTING_NORMALIZE_SQL,
    "listing_dedupe": LISTING_DEDUPE_SQL,
    "property_dashboard": PROPERTY_DASHBOARD_SQL,
}
