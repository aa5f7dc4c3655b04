"""Explicit schemas of the raw tables, so reads never depend on inference."""

from pyspark.sql import types as T

L, I, D, S, B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
TS, DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS = {
    "site_visits": _schema(
        ("user_id", L), ("region", S), ("device", S), ("channel", S),
        ("session_start", TS), ("session_end", TS), ("received_at", TS),
    ),
    "web_orders": _schema(
        ("order_id", L), ("user_id", L), ("ordered_at", TS), ("revenue", D),
        ("status", S), ("updated_at", TS),
    ),
    "ad_costs": _schema(("campaign_id", L), ("day", DT), ("channel", S), ("costs", D)),
    "flat_listings": _schema(
        ("listing_id", L), ("total_images", I), ("last_price", D), ("total_area", D),
        ("first_day_exposition", S), ("rooms", I), ("ceiling_height", D),
        ("floors_total", I), ("living_area", D), ("floor", I), ("is_apartment", B),
        ("studio", B), ("open_plan", B), ("kitchen_area", D), ("balcony", I),
        ("locality_name", S), ("airports_nearest", D), ("city_centers_nearest", D),
        ("parks_around3000", I), ("parks_nearest", D), ("ponds_around3000", I),
        ("ponds_nearest", D), ("days_exposition", D),
    ),
    "gamers": _schema(
        ("player_id", L), ("nickname", S), ("race", S), ("char_class", S), ("gender", S),
        ("server", S), ("registered_at", TS), ("payer", I),
    ),
    "game_items": _schema(("item_code", I), ("item_name", S), ("category", S)),
    "item_purchases": _schema(
        ("transaction_id", L), ("player_id", L), ("item_code", I), ("purchase_date", S),
        ("purchase_time", S), ("amount", D), ("seller_id", S),
    ),
    "companies": _schema(
        ("company_id", L), ("name", S), ("category_code", S), ("status", S),
        ("founded_at", DT), ("closed_at", DT), ("domain", S), ("country_code", S),
        ("tag_list", T.ArrayType(S, True)),
    ),
    "funding_rounds": _schema(
        ("round_id", L), ("company_id", L), ("funded_at", DT), ("round_type", S),
        ("raised_amount", D), ("pre_money_valuation", D), ("participants", I),
    ),
    "acquisitions": _schema(
        ("acquisition_id", L), ("acquiring_company_id", L), ("acquired_company_id", L),
        ("term_code", S), ("price_amount", D), ("acquired_at", DT),
    ),
}
