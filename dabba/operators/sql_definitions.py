"""Plain-SQL statements of what each report returns, for checking the Spark jobs.

Each constant is an independent DuckDB query over the nine tables registered as
views under their own names.  The tests run them next to the Spark jobs and
compare the results row for row.  Rates are rounded half away from zero with
exact integer arithmetic (values scaled by 10,000), because DuckDB divides
decimals as doubles.
"""

from __future__ import annotations


def _round_div(a: str, b: str, factor: int, places: int = 2) -> str:
    """SQL for ``round(factor * a / b, places)`` half away from zero; NULL when b is 0 or NULL."""
    scale = 10 ** places
    big_a = f"CAST(({a}) * 10000 AS HUGEINT)"
    big_b = f"CAST(({b}) * 10000 AS HUGEINT)"
    return (
        f"(CASE WHEN ({b}) IS NULL OR ({b}) = 0 OR ({a}) IS NULL THEN NULL "
        f"ELSE CAST(sign({big_a}) * sign({big_b}) * ((2 * {factor * scale} * abs({big_a}) + abs({big_b})) "
        f"// (2 * abs({big_b}))) AS DOUBLE) / {scale} END)"
    )


def pct(a: str, b: str) -> str:
    return _round_div(a, b, 100)


def ratio(a: str, b: str, places: int = 2) -> str:
    return _round_div(a, b, 1, places)


# Shared prefix: distinct copies of the activity tables and the order ledger.
LEDGER_CTE = """
WITH o AS (SELECT DISTINCT * FROM food_orders),
s AS (SELECT DISTINCT * FROM app_sessions),
c AS (SELECT order_id, bool_or(food_rescue_availed = 'Yes') AS yes FROM order_items_cancelled GROUP BY order_id),
ledger AS (
  SELECT o.*,
    CASE WHEN c.order_id IS NULL THEN 'Completed' WHEN c.yes THEN 'Food Rescue Availed' ELSE 'Cancelled' END AS order_status,
    CAST(CASE WHEN c.order_id IS NULL THEN 0.25 * o.total_price + o.delivery_fee_paid ELSE 0 END AS DECIMAL(16,4))
      AS gross_platform_revenue_per_order,
    CAST(CASE WHEN c.order_id IS NULL THEN 0
              WHEN c.yes THEN 0.50 * (o.total_price + o.delivery_fee_paid)
              ELSE o.total_price + o.delivery_fee_paid END AS DECIMAL(16,4)) AS loss_per_order
  FROM o LEFT JOIN c ON o.order_id = c.order_id),
uso AS (
  SELECT u.user_id, u.city, u.gold_member, s.app_session_id, l.order_id, l.order_status,
         l.gross_platform_revenue_per_order AS rev, l.loss_per_order AS loss, l.total_price, l.delivery_fee_paid,
         l.order_time
  FROM app_users u LEFT JOIN s ON u.user_id = s.user_id LEFT JOIN ledger l ON s.app_session_id = l.app_session_id)
"""

CANCELLATION_ROLLUP = """
SELECT order_id,
  CASE WHEN bool_or(food_rescue_availed = 'Yes') THEN 'Yes' WHEN bool_or(food_rescue_availed = 'No') THEN 'No' END
    AS food_rescue_availed,
  CAST(count(DISTINCT order_item_cancelled_id) AS BIGINT) AS cancelled_lines
FROM order_items_cancelled GROUP BY order_id
"""

ORDER_LEDGER = LEDGER_CTE + "SELECT * FROM ledger"

USER_SESSION_ORDERS = LEDGER_CTE + """
SELECT user_id, city, gold_member, app_session_id, order_id, order_status,
  rev AS gross_platform_revenue_per_order, loss AS loss_per_order FROM uso
"""

CITY_PERFORMANCE = LEDGER_CTE + f"""
, g AS (SELECT city, sum(rev) AS rev, count(DISTINCT CASE WHEN order_status = 'Completed' THEN order_id END) AS n,
          count(DISTINCT app_session_id) AS sess, sum(loss) AS loss FROM uso GROUP BY city)
SELECT city, CAST(rev AS DOUBLE) AS gross_platform_revenue, CAST(n AS BIGINT) AS total_orders,
  {ratio('rev', 'n')} AS average_order_value, {pct('n', 'sess')} AS conversion_rate,
  CAST(loss AS DOUBLE) AS total_loss FROM g
"""

RESCUE_IMPACT = LEDGER_CTE + f"""
, g AS (SELECT CASE WHEN order_time IS NULL THEN 'error'
                    WHEN order_time < TIMESTAMP '2024-11-01 00:00:00' THEN 'Pre Food Rescue Feature'
                    ELSE 'Post Food Rescue Feature' END AS time_frame,
          sum(CASE WHEN order_status = 'Cancelled' THEN total_price + delivery_fee_paid
                   WHEN order_status = 'Food Rescue Availed' THEN 0.50 * (total_price + delivery_fee_paid)
                   ELSE 0 END) AS loss,
          sum(CASE WHEN order_status = 'Food Rescue Availed' THEN 0.50 * (total_price + delivery_fee_paid) END) AS avoided,
          sum(CASE WHEN order_status IN ('Cancelled', 'Food Rescue Availed') THEN total_price + delivery_fee_paid END) AS lost
        FROM ledger GROUP BY 1)
SELECT time_frame, CAST(loss AS DOUBLE) AS total_loss, CAST(coalesce(avoided, 0) AS DOUBLE) AS total_loss_avoided,
  {pct('avoided', 'lost')} AS pct_loss_avoided FROM g
"""

MONTHLY_TREND = LEDGER_CTE + f"""
, m AS (SELECT CAST(year(order_time) AS INT) AS year, CAST(month(order_time) AS INT) AS month,
          count(*) AS n, sum(gross_platform_revenue_per_order) AS rev
        FROM ledger WHERE order_status = 'Completed' AND order_time IS NOT NULL
          AND NOT (order_time >= TIMESTAMP '2025-07-01' AND order_time < TIMESTAMP '2025-08-01')
        GROUP BY 1, 2),
w AS (SELECT *, lag(n) OVER (ORDER BY year, month) AS pn, lag(rev) OVER (ORDER BY year, month) AS prev,
        sum(n) OVER (ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rn,
        sum(rev) OVER (ORDER BY year, month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rr FROM m)
SELECT year, month, CAST(n AS BIGINT) AS order_count, {pct('n - pn', 'pn')} AS mom_order_pct,
  CAST(rn AS BIGINT) AS rolling_3m_orders, CAST(rev AS DOUBLE) AS monthly_revenue,
  {pct('rev - prev', 'prev')} AS mom_revenue_pct, CAST(rr AS DOUBLE) AS rolling_3m_revenue FROM w
"""

MONTHLY_BUYERS = """
SELECT DISTINCT s.user_id, o.order_id, CAST(year(o.order_time) AS INT) AS order_year,
  CAST(month(o.order_time) AS INT) AS order_month
FROM food_orders o JOIN app_sessions s ON o.app_session_id = s.app_session_id
JOIN app_users u ON u.user_id = s.user_id
WHERE o.order_time >= TIMESTAMP '2025-03-01' AND o.order_time < TIMESTAMP '2025-07-01'
"""

_GROWTH_COUNTS = f"""
WITH b AS ({MONTHLY_BUYERS}),
k AS (SELECT count(DISTINCT CASE WHEN order_month = 3 THEN user_id END) AS m3,
             count(DISTINCT CASE WHEN order_month = 4 THEN user_id END) AS m4,
             count(DISTINCT CASE WHEN order_month = 5 THEN user_id END) AS m5,
             count(DISTINCT CASE WHEN order_month = 6 THEN user_id END) AS m6 FROM b),
g AS (SELECT CAST(m3 AS BIGINT) AS mar_2025_users, CAST(m4 AS BIGINT) AS apr_2025_users,
        {pct('m4 - m3', 'm3')} AS apr_mom_change_rate, CAST(m5 AS BIGINT) AS may_2025_users,
        {pct('m5 - m4', 'm4')} AS may_mom_change_rate, CAST(m6 AS BIGINT) AS jun_2025_users,
        {pct('m6 - m5', 'm5')} AS jun_mom_change_rate FROM k)
"""

ACTIVE_USER_GROWTH = _GROWTH_COUNTS + "SELECT * FROM g"

GROWTH_AVERAGES = _GROWTH_COUNTS + """
SELECT round((apr_mom_change_rate + may_mom_change_rate + jun_mom_change_rate) / 3, 4) AS simple_average_mom,
  round((apr_mom_change_rate + 2 * may_mom_change_rate + 3 * jun_mom_change_rate) / 6, 4) AS weighted_average_mom,
  jun_2025_users AS base_month_users FROM g
"""

ACTIVE_USER_FORECAST = _GROWTH_COUNTS + """
, a AS (SELECT (apr_mom_change_rate + may_mom_change_rate + jun_mom_change_rate) / 3 AS sg,
          (apr_mom_change_rate + 2 * may_mom_change_rate + 3 * jun_mom_change_rate) / 6 AS wg,
          jun_2025_users AS b FROM g)
SELECT CAST(round(b * pow(1 + sg / 100, 1)) AS BIGINT) AS july_2025_simple_forecast,
  CAST(round(b * pow(1 + wg / 100, 1)) AS BIGINT) AS july_2025_weighted_forecast,
  CAST(round(b * pow(1 + sg / 100, 2)) AS BIGINT) AS august_2025_simple_forecast,
  CAST(round(b * pow(1 + wg / 100, 2)) AS BIGINT) AS august_2025_weighted_forecast FROM a
"""

_SESSION_ORDERS = LEDGER_CTE + """
, so AS (SELECT s.app_session_id, s.user_id, s.utm_source, s.device_type, s.created_at, l.order_id, l.order_status,
           l.gross_platform_revenue_per_order AS rev
         FROM s LEFT JOIN ledger l ON s.app_session_id = l.app_session_id)
"""

TRAFFIC_SOURCE_PERFORMANCE = _SESSION_ORDERS + f"""
, g AS (SELECT CASE WHEN utm_source IN ('facebook', 'instagram', 'google') THEN 'paid_traffic'
                    WHEN utm_source IN ('email', 'notification') THEN 'brand_driven' ELSE 'organic' END AS traffic_source,
          count(DISTINCT app_session_id) AS sess, sum(rev) AS rev,
          count(DISTINCT CASE WHEN order_status = 'Completed' THEN order_id END) AS n FROM so GROUP BY 1)
SELECT traffic_source, CAST(sess AS BIGINT) AS total_sessions, CAST(rev AS DOUBLE) AS gross_platform_revenue,
  CAST(n AS BIGINT) AS total_orders, {ratio('rev', 'sess')} AS revenue_per_session, {pct('n', 'sess')} AS conversion_rate
FROM g
"""

SESSION_STAGE_FLAGS = """
SELECT app_session_id,
  CAST(max(CASE WHEN pageview_url = '/home-page' THEN 1 ELSE 0 END) AS INT) AS viewed_home,
  CAST(max(CASE WHEN pageview_url = '/search' THEN 1 ELSE 0 END) AS INT) AS viewed_search,
  CAST(max(CASE WHEN pageview_url = '/restaurants' THEN 1 ELSE 0 END) AS INT) AS viewed_restaurants,
  CAST(max(CASE WHEN pageview_url = '/menu' THEN 1 ELSE 0 END) AS INT) AS viewed_menu,
  CAST(max(CASE WHEN pageview_url = '/cart' THEN 1 ELSE 0 END) AS INT) AS viewed_cart
FROM app_pageviews GROUP BY app_session_id
"""

CART_SESSIONS = "SELECT DISTINCT app_session_id FROM app_pageviews WHERE pageview_url = '/cart'"

PAGEVIEW_FUNNEL = LEDGER_CTE + f"""
, f AS ({SESSION_STAGE_FLAGS}),
t AS (SELECT sum(viewed_home) AS h, sum(viewed_search) AS se, sum(viewed_restaurants) AS r, sum(viewed_menu) AS m,
        sum(viewed_cart) AS c,
        (SELECT count(DISTINCT l.order_id) FROM ledger l JOIN f f2 ON l.app_session_id = f2.app_session_id
          WHERE l.order_status = 'Completed') AS p FROM f)
SELECT CAST(h AS BIGINT) AS homepage_sessions, CAST(se AS BIGINT) AS to_search, {pct('se', 'h')} AS pct_to_search,
  CAST(r AS BIGINT) AS to_restaurants, {pct('r', 'se')} AS pct_to_restaurants, CAST(m AS BIGINT) AS to_menu,
  {pct('m', 'r')} AS pct_to_menu, CAST(c AS BIGINT) AS to_cart, {pct('c', 'm')} AS pct_to_cart,
  CAST(p AS BIGINT) AS placed_orders, {pct('p', 'c')} AS pct_placed_orders FROM t
"""

DEVICE_PERFORMANCE = _SESSION_ORDERS + f"""
, cs AS ({CART_SESSIONS}),
g AS (SELECT so.device_type, count(DISTINCT so.app_session_id) AS sess,
        count(DISTINCT CASE WHEN so.order_status = 'Completed' THEN so.order_id END) AS n,
        count(DISTINCT cs.app_session_id) AS carts, sum(so.rev) AS rev
      FROM so LEFT JOIN cs ON so.app_session_id = cs.app_session_id GROUP BY 1)
SELECT device_type, CAST(sess AS BIGINT) AS total_sessions, CAST(n AS BIGINT) AS total_orders,
  {pct('n', 'sess')} AS conversion_rate, {pct('carts - n', 'carts')} AS cart_abandonment_rate,
  {ratio('rev', 'sess')} AS revenue_per_session FROM g
"""

DEVICE_SOURCE_CONVERSION = _SESSION_ORDERS + f"""
, g AS (SELECT device_type, utm_source, count(DISTINCT app_session_id) AS sess,
          count(DISTINCT CASE WHEN order_status = 'Completed' THEN order_id END) AS n FROM so GROUP BY 1, 2)
SELECT device_type, utm_source, CAST(sess AS BIGINT) AS total_sessions, CAST(n AS BIGINT) AS total_orders,
  {pct('n', 'sess')} AS conversion_rate FROM g
"""

CART_SIZE_DELIVERY = LEDGER_CTE + f"""
, g AS (SELECT CASE WHEN sales_quantity = 1 THEN 'Single Item' WHEN sales_quantity BETWEEN 2 AND 4 THEN 'Medium Size Cart'
                    WHEN sales_quantity >= 5 THEN 'Big Cart' ELSE 'Error' END AS order_cart_size,
          sum(date_sub('minute', order_time, delivery_time)) AS mins, count(date_sub('minute', order_time, delivery_time)) AS k,
          sum(delivery_fee_paid) AS fees, count(delivery_fee_paid) AS nf, sum(total_price + delivery_fee_paid) AS gross
        FROM ledger WHERE order_status = 'Completed' GROUP BY 1)
SELECT order_cart_size, CAST({ratio('mins', 'k', 0)} AS BIGINT) AS average_delivery_time,
  {ratio('fees', 'nf')} AS average_delivery_fee, {pct('fees', 'gross')} AS delivery_fee_pct_of_gmv FROM g
"""

WEEKDAY_HOUR_SESSIONS = """
SELECT CAST(dayofweek(created_at) + 1 AS INT) AS weekday, CAST(hour(created_at) AS INT) AS hour,
  CAST(count(DISTINCT app_session_id) AS BIGINT) AS no_of_sessions
FROM app_sessions GROUP BY 1, 2
"""

BUSIEST_HOURS = f"""
WITH c AS ({WEEKDAY_HOUR_SESSIONS}),
h AS (SELECT hour, sum(no_of_sessions) AS total,
        max(CASE WHEN weekday = 2 THEN no_of_sessions END) AS monday, max(CASE WHEN weekday = 3 THEN no_of_sessions END) AS tuesday,
        max(CASE WHEN weekday = 4 THEN no_of_sessions END) AS wednesday, max(CASE WHEN weekday = 5 THEN no_of_sessions END) AS thursday,
        max(CASE WHEN weekday = 6 THEN no_of_sessions END) AS friday, max(CASE WHEN weekday = 7 THEN no_of_sessions END) AS saturday,
        max(CASE WHEN weekday = 1 THEN no_of_sessions END) AS sunday FROM c GROUP BY hour)
SELECT CAST(dense_rank() OVER (ORDER BY total DESC) AS INT) AS busiest_hour_ranking, CAST(total AS BIGINT) AS total_sessions,
  hour, monday, tuesday, wednesday, thursday, friday, saturday, sunday FROM h
"""

_RIDER_RANKS = LEDGER_CTE + """
, d AS (SELECT l.delivery_agent_id, count(DISTINCT l.order_id) AS n FROM ledger l
        JOIN delivery_agents a ON a.delivery_agent_id = l.delivery_agent_id
        WHERE l.order_status IN ('Completed', 'Food Rescue Availed') GROUP BY 1),
rk AS (SELECT CAST(dense_rank() OVER (ORDER BY n) AS INT) AS count_rank, delivery_agent_id, CAST(n AS BIGINT) AS deliveries_done FROM d)
"""

RIDER_DELIVERY_RANKS = _RIDER_RANKS + "SELECT * FROM rk"

RIDER_UNDERUTILISATION = _RIDER_RANKS + f"""
, t AS (SELECT count(*) FILTER (WHERE count_rank <= 0.25 * (SELECT max(count_rank) FROM rk)) AS below, count(*) AS n FROM rk)
SELECT CAST(below AS BIGINT) AS riders_below_p25_count, {pct('below', 'n')} AS under_utilisation_rate FROM t
"""

USER_ACTIVITY_COUNTS = LEDGER_CTE + """
SELECT user_id, CAST(count(DISTINCT CASE WHEN order_status = 'Completed' THEN order_id END) AS BIGINT) AS order_count,
  CAST(count(DISTINCT app_session_id) AS BIGINT) AS session_count FROM uso GROUP BY user_id
"""

USER_SEGMENTS = f"""
WITH x AS ({USER_ACTIVITY_COUNTS})
SELECT CASE WHEN order_count = 0 THEN 'No Orders' WHEN order_count = 1 THEN 'Single Order'
            WHEN order_count BETWEEN 2 AND 4 THEN 'Occasional' ELSE 'Regular' END AS user_purchase_frequency,
  CASE WHEN session_count = 0 THEN 'Inactive' WHEN session_count BETWEEN 1 AND 3 THEN 'Low Engagement'
       WHEN session_count BETWEEN 4 AND 6 THEN 'Medium Engagement' ELSE 'High Engagement' END AS user_engagement_behaviour,
  CAST(count(*) AS BIGINT) AS no_of_users FROM x GROUP BY 1, 2
"""

CUSTOMER_RFM = LEDGER_CTE + """
, b AS (SELECT user_id, any_value(name) AS name, any_value(gold_member) AS gold_member, max(CAST(order_time AS DATE)) AS last_order_placed,
          count(DISTINCT order_id) AS frequency, sum(rev) AS clv, sum(total_price + delivery_fee_paid) AS spent
        FROM (SELECT uso.*, u.name FROM uso JOIN app_users u USING (user_id)) WHERE order_status = 'Completed' GROUP BY user_id)
SELECT CAST(rank() OVER (ORDER BY clv DESC NULLS LAST) AS INT) AS ranking, user_id, name, gold_member, last_order_placed,
  CAST(frequency AS BIGINT) AS frequency, CAST(clv AS DOUBLE) AS platform_clv, CAST(spent AS DOUBLE) AS total_spent FROM b
"""

CUSTOMER_RFM_SCORES = LEDGER_CTE + """
, b AS (SELECT user_id, max(CAST(order_time AS DATE)) AS last_date, count(DISTINCT order_id) AS frequency, sum(rev) AS clv
        FROM uso WHERE order_status = 'Completed' GROUP BY user_id),
r AS (SELECT *, CAST(date_diff('day', last_date, (SELECT max(last_date) FROM b) + INTERVAL 1 DAY) AS INT) AS recency_days,
        count(*) OVER () AS n FROM b),
k AS (SELECT *, rank() OVER (ORDER BY recency_days DESC NULLS FIRST) AS rr, rank() OVER (ORDER BY frequency ASC NULLS FIRST) AS fr,
        rank() OVER (ORDER BY clv ASC NULLS FIRST) AS mr FROM r)
SELECT user_id, recency_days, CAST(frequency AS BIGINT) AS frequency, CAST(clv AS DOUBLE) AS platform_clv,
  CAST(1 + floor(5 * (rr - 1) / n) AS INT) AS r_score, CAST(1 + floor(5 * (fr - 1) / n) AS INT) AS f_score,
  CAST(1 + floor(5 * (mr - 1) / n) AS INT) AS m_score,
  CAST(1 + floor(5 * (rr - 1) / n) AS INT)::VARCHAR || CAST(1 + floor(5 * (fr - 1) / n) AS INT)::VARCHAR
    || CAST(1 + floor(5 * (mr - 1) / n) AS INT)::VARCHAR AS rfm_code FROM k
"""

ITEMS_PER_ORDER = """
SELECT order_id, CAST(sum(quantity) AS BIGINT) AS items_count FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
"""

MEMBERSHIP_COMPARISON = LEDGER_CTE + f"""
, ipo AS ({ITEMS_PER_ORDER}),
x AS (SELECT CASE WHEN gold_member = 'Yes' THEN 'Gold Members' ELSE 'Non-Gold Members' END AS membership_status,
        uso.order_id, uso.order_status, coalesce(ipo.items_count, 0) AS units
      FROM uso LEFT JOIN ipo ON uso.order_id = ipo.order_id),
g AS (SELECT membership_status,
        count(DISTINCT CASE WHEN order_status = 'Completed' THEN order_id END) AS done,
        sum(CASE WHEN order_status = 'Completed' THEN units END) AS done_units,
        count(DISTINCT CASE WHEN order_status IN ('Cancelled', 'Food Rescue Availed') THEN order_id END) AS lost,
        sum(CASE WHEN order_status IN ('Cancelled', 'Food Rescue Availed') THEN units END) AS lost_units,
        count(DISTINCT order_id) AS orders FROM x GROUP BY 1)
SELECT membership_status, CAST(done AS BIGINT) AS completed_orders, {ratio('coalesce(done_units, 0)', 'done')} AS items_per_completed_order,
  {pct('lost', 'orders')} AS cancellation_rate, {ratio('coalesce(lost_units, 0)', 'lost')} AS items_per_cancelled_order FROM g
"""

ORDER_VALUE_WALLET = LEDGER_CTE + f"""
, g AS (SELECT CASE WHEN total_price + delivery_fee_paid <= 300 THEN 'Low Value Order'
                    WHEN total_price + delivery_fee_paid BETWEEN 301 AND 600 THEN 'Standard Value Order'
                    WHEN total_price + delivery_fee_paid BETWEEN 601 AND 900 THEN 'High Value Order'
                    WHEN total_price + delivery_fee_paid > 900 THEN 'Mega Value Order' END AS order_value_type,
          count(DISTINCT order_id) AS n, count(DISTINCT CASE WHEN payment_mode = 'Wallet' THEN order_id END) AS w
        FROM ledger WHERE order_status = 'Completed' GROUP BY 1)
SELECT order_value_type, CAST(n AS BIGINT) AS completed_orders, CAST(w AS BIGINT) AS orders_paid_using_wallet,
  {pct('w', 'n')} AS pct_paid_using_wallet FROM g
"""

_SHARES = LEDGER_CTE + f"""
, j AS (SELECT r.city, r.restaurant_id, l.order_id, 0.25 * l.total_price AS comm
        FROM ledger l LEFT JOIN restaurants r ON l.restaurant_id = r.restaurant_id WHERE l.order_status = 'Completed'),
g AS (SELECT city, restaurant_id, sum(comm) AS comm, count(DISTINCT order_id) AS n FROM j GROUP BY 1, 2),
ct AS (SELECT city, sum(comm) AS cc, sum(n) AS cn FROM g GROUP BY 1),
nt AS (SELECT sum(comm) AS nc, sum(n) AS nn FROM g),
sh AS (SELECT g.city, g.restaurant_id, {pct('g.comm', 'ct.cc')} AS city_commission_share_pct,
         {pct('g.comm', 'nt.nc')} AS national_commission_share_pct, {pct('g.n', 'ct.cn')} AS city_order_share_pct,
         {pct('g.n', 'nt.nn')} AS national_order_share_pct
       FROM g LEFT JOIN ct ON g.city = ct.city CROSS JOIN nt)
"""

RESTAURANT_SHARES = _SHARES + "SELECT * FROM sh"

TOP_RESTAURANTS_BY_CITY = _SHARES + """
, r AS (SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY city_commission_share_pct DESC NULLS LAST,
          national_commission_share_pct DESC NULLS LAST, restaurant_id ASC NULLS LAST) AS INT) AS city_wise_rank FROM sh)
SELECT city, city_wise_rank, restaurant_id, city_commission_share_pct, national_commission_share_pct,
  city_order_share_pct, national_order_share_pct FROM r WHERE city_wise_rank <= 3
"""

TOP_RATED_RESTAURANTS = """
WITH k AS (SELECT *, row_number() OVER (ORDER BY rating DESC NULLS LAST, number_of_reviews DESC, restaurant_id) AS rn
           FROM restaurants WHERE number_of_reviews > (SELECT avg(number_of_reviews) FROM restaurants))
SELECT CAST(rn AS INT) AS ranking, restaurant_id, cuisine, city, rating, number_of_reviews FROM k WHERE rn <= 10
"""

PRIMARY_PRODUCTS = LEDGER_CTE + """
SELECT l.order_id, l.primary_product_id, m.fooditem_name AS primary_product
FROM ledger l LEFT JOIN menu m ON l.primary_product_id = m.food_item_id WHERE l.order_status = 'Completed'
"""

MEAL_PAIRINGS = LEDGER_CTE + """
, p AS (SELECT l.order_id, l.primary_product_id, m.fooditem_name AS a FROM ledger l
        LEFT JOIN menu m ON l.primary_product_id = m.food_item_id WHERE l.order_status = 'Completed'),
x AS (SELECT p.order_id, p.a, m2.fooditem_name AS b FROM p JOIN order_items i ON i.order_id = p.order_id
        AND i.is_primary_item = 'No' AND i.food_item_id <> p.primary_product_id
      LEFT JOIN menu m2 ON i.food_item_id = m2.food_item_id),
g AS (SELECT CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN least(a, b) END AS combo_item_1,
        CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN greatest(a, b) END AS combo_item_2,
        count(DISTINCT order_id) AS n FROM x GROUP BY 1, 2)
SELECT combo_item_1, combo_item_2, CAST(n AS BIGINT) AS combo_order_count FROM g
ORDER BY n DESC, combo_item_1 ASC NULLS LAST, combo_item_2 ASC NULLS LAST LIMIT 10
"""

TOP_DISHES_BY_CITY = LEDGER_CTE + """
, x AS (SELECT r.city, m.fooditem_name, i.order_id, i.quantity FROM (SELECT DISTINCT * FROM order_items) i
        JOIN ledger l ON l.order_id = i.order_id AND l.order_status = 'Completed'
        JOIN restaurants r ON r.restaurant_id = l.restaurant_id
        JOIN menu m ON m.food_item_id = i.food_item_id WHERE m.fooditem_name IS NOT NULL),
g AS (SELECT city, fooditem_name, sum(quantity) AS units, count(DISTINCT order_id) AS orders FROM x GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY units DESC, orders DESC, fooditem_name) AS dish_rank FROM g)
SELECT city, CAST(dish_rank AS INT) AS dish_rank, fooditem_name, CAST(units AS BIGINT) AS units, CAST(orders AS BIGINT) AS orders
FROM r WHERE dish_rank <= 5
"""

DELIVERY_TIME_PERCENTILES = LEDGER_CTE + """
, x AS (SELECT r.city, date_sub('minute', l.order_time, l.delivery_time) AS v FROM ledger l
        JOIN restaurants r ON r.restaurant_id = l.restaurant_id
        WHERE l.order_status = 'Completed' AND l.order_time IS NOT NULL AND l.delivery_time IS NOT NULL)
SELECT city, CAST(count(*) AS BIGINT) AS orders, CAST(quantile_disc(v, 0.5) AS BIGINT) AS p50_minutes,
  CAST(quantile_disc(v, 0.9) AS BIGINT) AS p90_minutes, CAST(quantile_disc(v, 0.99) AS BIGINT) AS p99_minutes
FROM x GROUP BY city
"""

PAYMENT_MODE_MONTHLY = LEDGER_CTE + f"""
, g AS (SELECT CAST(year(order_time) AS INT) AS year, CAST(month(order_time) AS INT) AS month, payment_mode,
          count(DISTINCT order_id) AS n FROM ledger WHERE order_status = 'Completed' GROUP BY 1, 2, 3),
t AS (SELECT *, sum(n) OVER (PARTITION BY year, month) AS tot FROM g)
SELECT year, month, payment_mode, CAST(n AS BIGINT) AS orders, {pct('n', 'tot')} AS share_pct FROM t
"""

CUISINE_PERFORMANCE = LEDGER_CTE + f"""
, g AS (SELECT r.city, r.cuisine, count(DISTINCT CASE WHEN l.order_status = 'Completed' THEN l.order_id END) AS done,
          sum(CASE WHEN l.order_status = 'Completed' THEN 0.25 * l.total_price END) AS comm,
          count(DISTINCT CASE WHEN l.order_status <> 'Completed' THEN l.order_id END) AS lost,
          count(DISTINCT l.order_id) AS n
        FROM ledger l JOIN restaurants r ON r.restaurant_id = l.restaurant_id GROUP BY 1, 2)
SELECT city, cuisine, CAST(done AS BIGINT) AS completed_orders, CAST(coalesce(comm, 0) AS DOUBLE) AS commission,
  {pct('lost', 'n')} AS cancellation_rate FROM g
"""

RESCUE_MONTHLY_SAVINGS = LEDGER_CTE + f"""
, g AS (SELECT CAST(year(order_time) AS INT) AS year, CAST(month(order_time) AS INT) AS month,
          count(DISTINCT CASE WHEN order_status = 'Cancelled' THEN order_id END) AS cn,
          count(DISTINCT CASE WHEN order_status = 'Food Rescue Availed' THEN order_id END) AS rn,
          sum(CASE WHEN order_status = 'Cancelled' THEN total_price + delivery_fee_paid
                   WHEN order_status = 'Food Rescue Availed' THEN 0.50 * (total_price + delivery_fee_paid) END) AS loss,
          sum(CASE WHEN order_status = 'Food Rescue Availed' THEN 0.50 * (total_price + delivery_fee_paid) END) AS av,
          sum(CASE WHEN order_status <> 'Completed' THEN total_price + delivery_fee_paid END) AS lost
        FROM ledger WHERE order_time IS NOT NULL GROUP BY 1, 2)
SELECT year, month, CAST(cn AS BIGINT) AS cancelled_orders, CAST(rn AS BIGINT) AS rescued_orders,
  CAST(coalesce(loss, 0) AS DOUBLE) AS total_loss, CAST(coalesce(av, 0) AS DOUBLE) AS loss_avoided,
  {pct('av', 'lost')} AS pct_loss_avoided FROM g
"""

_BUYER_ORDERS = LEDGER_CTE + """
, bo AS (SELECT s.user_id, l.order_id, l.order_time, s.utm_source FROM ledger l
         JOIN s ON s.app_session_id = l.app_session_id JOIN app_users u ON u.user_id = s.user_id
         WHERE l.order_status = 'Completed'),
bm AS (SELECT DISTINCT user_id, date_trunc('month', order_time) AS m FROM bo),
fm AS (SELECT user_id, min(m) AS first_m FROM bm GROUP BY 1)
"""

NEW_VS_REPEAT_BUYERS = _BUYER_ORDERS + """
SELECT CAST(year(bm.m) AS INT) AS year, CAST(month(bm.m) AS INT) AS month, CAST(count(*) AS BIGINT) AS buyers,
  CAST(count(*) FILTER (WHERE bm.m = fm.first_m) AS BIGINT) AS new_buyers,
  CAST(count(*) FILTER (WHERE bm.m <> fm.first_m) AS BIGINT) AS returning_buyers
FROM bm JOIN fm USING (user_id) GROUP BY 1, 2
"""

USER_COHORT_RETENTION = _BUYER_ORDERS + f"""
, g AS (SELECT strftime(fm.first_m, '%Y-%m') AS cohort_month,
          CAST(date_diff('month', fm.first_m, bm.m) AS INT) AS month_offset, count(*) AS active
        FROM bm JOIN fm USING (user_id) GROUP BY 1, 2),
z AS (SELECT strftime(first_m, '%Y-%m') AS cohort_month, count(*) AS size FROM fm GROUP BY 1)
SELECT g.cohort_month, month_offset, CAST(size AS BIGINT) AS cohort_size, CAST(active AS BIGINT) AS active_users,
  {pct('active', 'size')} AS retention_pct FROM g JOIN z USING (cohort_month)
"""

FIRST_ORDER_CHANNEL = _BUYER_ORDERS + """
, f AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_time, order_id) AS k FROM bo)
SELECT CAST(year(order_time) AS INT) AS year, CAST(month(order_time) AS INT) AS month,
  CASE WHEN utm_source IN ('facebook', 'instagram', 'google') THEN 'paid_traffic'
       WHEN utm_source IN ('email', 'notification') THEN 'brand_driven' ELSE 'organic' END AS traffic_source,
  CAST(count(DISTINCT user_id) AS BIGINT) AS new_buyers
FROM f WHERE k = 1 GROUP BY 1, 2, 3
"""

REPEAT_ORDER_GAPS = _BUYER_ORDERS + """
, g AS (SELECT user_id, epoch_us(order_time) / 1e6 - lag(epoch_us(order_time) / 1e6) OVER (PARTITION BY user_id ORDER BY order_time) AS gap,
          order_time FROM bo)
SELECT user_id, CAST(count(*) AS BIGINT) AS completed_orders,
  (epoch_us(max(order_time)) - epoch_us(min(order_time))) / 1e6 / (count(*) - 1) / 86400 AS mean_gap_days,
  max(gap) / 86400 AS max_gap_days
FROM g GROUP BY user_id HAVING count(*) >= 2
"""

ABANDONED_CART_USERS = LEDGER_CTE + """
, done AS (SELECT DISTINCT app_session_id FROM ledger WHERE order_status = 'Completed'),
a AS (SELECT s.* FROM s WHERE s.app_session_id IN (SELECT app_session_id FROM app_pageviews WHERE pageview_url = '/cart')
        AND s.app_session_id NOT IN (SELECT app_session_id FROM done) AND s.user_id IN (SELECT user_id FROM app_users))
SELECT user_id, CAST(count(DISTINCT app_session_id) AS BIGINT) AS abandoned_sessions, max(created_at) AS last_abandoned_at
FROM a GROUP BY user_id
"""

SESSION_SUMMARY = LEDGER_CTE + """
, pv AS (SELECT app_session_id, count(*) AS n, count(DISTINCT pageview_url) AS d, min(created_at) AS f, max(created_at) AS l,
           bool_or(pageview_url = '/cart') AS cart FROM (SELECT DISTINCT * FROM app_pageviews) GROUP BY 1),
done AS (SELECT DISTINCT app_session_id FROM ledger WHERE order_status = 'Completed')
SELECT s.app_session_id, CAST(coalesce(pv.n, 0) AS BIGINT) AS pageviews, CAST(coalesce(pv.d, 0) AS BIGINT) AS distinct_pages,
  pv.f AS first_view_at, pv.l AS last_view_at, CAST(date_sub('second', pv.f, pv.l) AS BIGINT) AS duration_seconds,
  coalesce(pv.cart, false) AS reached_cart, done.app_session_id IS NOT NULL AS has_completed_order
FROM (SELECT DISTINCT app_session_id FROM s) s LEFT JOIN pv USING (app_session_id) LEFT JOIN done USING (app_session_id)
"""

CITY_MONTHLY_REVENUE = LEDGER_CTE + """
SELECT u.city, CAST(year(l.order_time) AS INT) AS year, CAST(month(l.order_time) AS INT) AS month,
  CAST(sum(l.gross_platform_revenue_per_order) AS DOUBLE) AS gross_platform_revenue,
  CAST(count(DISTINCT CASE WHEN l.order_status = 'Completed' THEN l.order_id END) AS BIGINT) AS completed_orders,
  CAST(sum(l.loss_per_order) AS DOUBLE) AS total_loss
FROM ledger l JOIN s ON s.app_session_id = l.app_session_id JOIN app_users u ON u.user_id = s.user_id
GROUP BY 1, 2, 3
"""

RESTAURANT_MONTHLY_PERFORMANCE = LEDGER_CTE + """
SELECT restaurant_id, CAST(year(order_time) AS INT) AS year, CAST(month(order_time) AS INT) AS month,
  CAST(count(DISTINCT CASE WHEN order_status = 'Completed' THEN order_id END) AS BIGINT) AS completed_orders,
  CAST(coalesce(sum(CASE WHEN order_status = 'Completed' THEN 0.25 * total_price END), 0) AS DOUBLE) AS commission,
  CAST(count(DISTINCT CASE WHEN order_status = 'Cancelled' THEN order_id END) AS BIGINT) AS cancelled_orders,
  CAST(count(DISTINCT CASE WHEN order_status = 'Food Rescue Availed' THEN order_id END) AS BIGINT) AS rescued_orders,
  CAST(sum(loss_per_order) AS DOUBLE) AS total_loss
FROM ledger GROUP BY 1, 2, 3
"""

RIDER_MONTHLY_DELIVERIES = LEDGER_CTE + """
SELECT delivery_agent_id, CAST(year(order_time) AS INT) AS year, CAST(month(order_time) AS INT) AS month,
  CAST(count(DISTINCT order_id) AS BIGINT) AS deliveries,
  avg(CASE WHEN order_status = 'Completed' THEN date_sub('minute', order_time, delivery_time) END) AS avg_delivery_minutes
FROM ledger WHERE order_status IN ('Completed', 'Food Rescue Availed') AND delivery_agent_id IS NOT NULL GROUP BY 1, 2, 3
"""

GOLD_FEE_AUDIT = LEDGER_CTE + """
SELECT l.order_id, s.user_id, l.order_time, l.total_price, l.delivery_fee_paid FROM ledger l
JOIN s ON s.app_session_id = l.app_session_id JOIN app_users u ON u.user_id = s.user_id
WHERE u.gold_member = 'Yes' AND l.order_status = 'Completed' AND l.total_price > 199
  AND (l.delivery_fee_paid > 0 OR l.delivery_fee_paid IS NULL)
"""

APPROX_MONTHLY_BUYERS_EXACT = """
SELECT CAST(year(o.order_time) AS INT) AS year, CAST(month(o.order_time) AS INT) AS month,
  CAST(count(DISTINCT s.user_id) AS BIGINT) AS approx_buyers
FROM food_orders o JOIN app_sessions s ON o.app_session_id = s.app_session_id JOIN app_users u ON u.user_id = s.user_id
GROUP BY 1, 2
"""

APPROX_DAILY_VISITORS_EXACT = """
SELECT CAST(created_at AS DATE) AS visit_date, CAST(count(DISTINCT app_session_id) AS BIGINT) AS sessions,
  CAST(count(DISTINCT user_id) AS BIGINT) AS approx_visitors FROM app_sessions GROUP BY 1
"""

REFUND_RECONCILIATION = """
WITH r AS (SELECT order_id, sum(amount_of_refund) AS refund_total FROM (SELECT DISTINCT * FROM order_items_cancelled) GROUP BY 1),
o AS (SELECT DISTINCT order_id, total_price FROM food_orders)
SELECT o.order_id, o.total_price, CAST(r.refund_total AS DECIMAL(22,2)) AS refund_total,
  CAST(o.total_price - r.refund_total AS DECIMAL(23,2)) AS difference, (o.total_price - r.refund_total) = 0 AS matches
FROM o JOIN r USING (order_id)
"""

# The nine tables and each one's columns, in order (for the per-table statements below).
_TABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "app_users": ("user_id", "name", "city", "gold_member", "created_at"),
    "app_sessions": ("app_session_id", "user_id", "created_at", "utm_source", "device_type"),
    "app_pageviews": ("app_pageview_id", "app_session_id", "created_at", "pageview_url"),
    "food_orders": ("order_id", "app_session_id", "order_time", "delivery_time", "sales_quantity", "payment_mode",
                    "restaurant_id", "primary_product_id", "delivery_agent_id", "total_price", "delivery_fee_paid"),
    "order_items": ("order_item_id", "order_id", "food_item_id", "quantity", "price", "is_primary_item"),
    "order_items_cancelled": ("order_item_cancelled_id", "created_at", "order_id", "food_item_id",
                              "amount_of_refund", "food_rescue_availed"),
    "restaurants": ("restaurant_id", "cuisine", "cost_for_2", "city", "license_no", "rating", "number_of_reviews"),
    "menu": ("food_item_id", "restaurant_id", "fooditem_name", "price"),
    "delivery_agents": ("delivery_agent_id", "name", "city", "vehicle_type", "joined_at"),
}

RAW_TABLE_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS null_count, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count, "
    f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS repeated_rows FROM {t}"
    for t, cols in _TABLE_COLUMNS.items() for c in cols
)

DEDUPE_RAW_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(i.n AS BIGINT) AS rows_in, CAST(d.n AS BIGINT) AS rows_out, "
    f"CAST(i.n - d.n AS BIGINT) AS rows_dropped, CAST(k.n AS BIGINT) AS key_conflicts "
    f"FROM (SELECT count(*) AS n FROM {t}) i, (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM {t})) d, "
    f"(SELECT count(*) AS n FROM (SELECT {cols[0]} FROM (SELECT DISTINCT * FROM {t}) GROUP BY {cols[0]} "
    f"HAVING count(*) > 1)) k"
    for t, cols in _TABLE_COLUMNS.items()
)

# References between tables: child table, column, parent table, column.
_REFERENCES = (
    ("app_sessions", "user_id", "app_users", "user_id"),
    ("app_pageviews", "app_session_id", "app_sessions", "app_session_id"),
    ("food_orders", "app_session_id", "app_sessions", "app_session_id"),
    ("food_orders", "restaurant_id", "restaurants", "restaurant_id"),
    ("food_orders", "primary_product_id", "menu", "food_item_id"),
    ("food_orders", "delivery_agent_id", "delivery_agents", "delivery_agent_id"),
    ("order_items", "order_id", "food_orders", "order_id"),
    ("order_items", "food_item_id", "menu", "food_item_id"),
    ("order_items_cancelled", "order_id", "food_orders", "order_id"),
    ("order_items_cancelled", "food_item_id", "menu", "food_item_id"),
    ("menu", "restaurant_id", "restaurants", "restaurant_id"),
)

ORPHAN_REFERENCE_REPORT = "\nUNION ALL\n".join(
    f"SELECT '{c}.{col}->{p}.{pcol}' AS reference, CAST(count(*) AS BIGINT) AS child_rows, "
    f"CAST(count(*) FILTER (WHERE d.{col} IS NULL) AS BIGINT) AS null_refs, "
    f"CAST(count(*) FILTER (WHERE d.{col} IS NOT NULL AND k.v IS NULL) AS BIGINT) AS orphan_rows, "
    f"CAST(count(DISTINCT d.{col}) FILTER (WHERE d.{col} IS NOT NULL AND k.v IS NULL) AS BIGINT) AS orphan_values "
    f"FROM (SELECT DISTINCT * FROM {c}) d LEFT JOIN (SELECT DISTINCT {pcol} AS v FROM {p}) k ON d.{col} = k.v"
    for c, col, p, pcol in _REFERENCES
)

ORDER_INTEGRITY_CHECK = """
WITH o AS (SELECT DISTINCT * FROM food_orders),
l AS (SELECT order_id, count(*) AS n, count(*) FILTER (WHERE is_primary_item = 'Yes') AS np,
        max(food_item_id) FILTER (WHERE is_primary_item = 'Yes') AS pf, sum(quantity) AS q
      FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
shared AS (SELECT app_session_id FROM (SELECT DISTINCT app_session_id, order_id FROM o)
           GROUP BY app_session_id HAVING count(*) > 1),
codes AS (
  SELECT o.order_id, [
    CASE WHEN l.order_id IS NULL THEN 'no_lines' END,
    CASE WHEN l.order_id IS NOT NULL AND l.np <> 1 THEN 'primary_not_one' END,
    CASE WHEN l.order_id IS NOT NULL AND l.np = 1 AND l.pf <> o.primary_product_id THEN 'primary_mismatch' END,
    CASE WHEN l.order_id IS NOT NULL AND (o.sales_quantity IS NULL OR o.sales_quantity <> l.q)
         THEN 'quantity_mismatch' END,
    CASE WHEN o.delivery_time IS NULL THEN 'delivery_missing' END,
    CASE WHEN o.delivery_time < o.order_time THEN 'delivery_before_order' END,
    CASE WHEN o.app_session_id IN (SELECT app_session_id FROM shared) THEN 'shared_session' END,
    CASE WHEN o.app_session_id IS NULL
           OR NOT EXISTS (SELECT 1 FROM app_sessions s WHERE s.app_session_id = o.app_session_id)
         THEN 'unknown_session' END,
    CASE WHEN o.restaurant_id IS NULL
           OR NOT EXISTS (SELECT 1 FROM restaurants r WHERE r.restaurant_id = o.restaurant_id)
         THEN 'unknown_restaurant' END,
    CASE WHEN o.delivery_agent_id IS NULL
           OR NOT EXISTS (SELECT 1 FROM delivery_agents a WHERE a.delivery_agent_id = o.delivery_agent_id)
         THEN 'unknown_rider' END
  ] AS c
  FROM o LEFT JOIN l ON o.order_id = l.order_id)
SELECT order_id, list_sort(list_distinct(flatten(list(list_filter(c, lambda x: x IS NOT NULL))))) AS issues
FROM codes GROUP BY order_id
HAVING len(list_distinct(flatten(list(list_filter(c, lambda x: x IS NOT NULL))))) > 0
"""

STREAMING_HOURLY_SESSIONS = """
SELECT date_trunc('hour', created_at) AS window_start, CAST(count(DISTINCT app_session_id) AS BIGINT) AS sessions
FROM app_sessions GROUP BY 1
"""

STREAMING_DAILY_REVENUE = LEDGER_CTE + """
SELECT CAST(order_time AS DATE) AS order_date,
  CAST(count(DISTINCT order_id) FILTER (WHERE order_status = 'Completed') AS BIGINT) AS completed_orders,
  CAST(sum(gross_platform_revenue_per_order) AS DOUBLE) AS revenue,
  CAST(count(DISTINCT order_id) FILTER (WHERE order_status <> 'Completed') AS BIGINT) AS cancelled_orders,
  CAST(sum(loss_per_order) AS DOUBLE) AS loss
FROM ledger GROUP BY 1
"""

PAYMENT_MODE_CANCELLATIONS = LEDGER_CTE + f"""
, g AS (SELECT payment_mode, count(DISTINCT order_id) AS n,
          count(DISTINCT order_id) FILTER (WHERE order_status <> 'Completed') AS lost,
          count(DISTINCT order_id) FILTER (WHERE order_status = 'Food Rescue Availed') AS rescued,
          sum(loss_per_order) AS loss
        FROM ledger GROUP BY payment_mode)
SELECT payment_mode, CAST(n AS BIGINT) AS total_orders, CAST(lost AS BIGINT) AS cancelled_orders,
  CAST(rescued AS BIGINT) AS rescued_orders, {pct('lost', 'n')} AS cancellation_rate,
  CAST(loss AS DOUBLE) AS total_loss FROM g
"""

RATING_BAND_PERFORMANCE = LEDGER_CTE + f"""
, b AS (SELECT restaurant_id, CASE WHEN rating IS NULL THEN 'Unrated' WHEN rating < 3.5 THEN 'Below 3.5'
          WHEN rating < 4.0 THEN '3.5 to 3.9' WHEN rating < 4.5 THEN '4.0 to 4.4' ELSE '4.5 and above' END AS band
        FROM restaurants),
g AS (SELECT b.band, count(DISTINCT b.restaurant_id) AS rs, count(DISTINCT l.order_id) AS n,
        count(DISTINCT l.order_id) FILTER (WHERE l.order_status = 'Completed') AS done,
        count(DISTINCT l.order_id) FILTER (WHERE l.order_status <> 'Completed') AS lost,
        sum(CASE WHEN l.order_status = 'Completed' THEN 0.25 * l.total_price END) AS comm
      FROM ledger l JOIN b ON b.restaurant_id = l.restaurant_id GROUP BY b.band)
SELECT band AS rating_band, CAST(rs AS BIGINT) AS restaurants, CAST(done AS BIGINT) AS completed_orders,
  CAST(coalesce(comm, 0) AS DOUBLE) AS commission, {pct('lost', 'n')} AS cancellation_rate FROM g
"""

HOURLY_DELIVERY_PERFORMANCE = LEDGER_CTE + f"""
, t AS (SELECT order_id, CAST(hour(order_time) AS INT) AS hour, date_sub('minute', order_time, delivery_time) AS m
        FROM ledger WHERE order_status = 'Completed' AND delivery_time IS NOT NULL AND delivery_time >= order_time),
g AS (SELECT hour, count(DISTINCT order_id) AS n, sum(m) AS total, count(*) FILTER (WHERE m > 45) AS late
      FROM t GROUP BY hour)
SELECT hour, CAST(n AS BIGINT) AS completed_orders, {ratio('total', 'n')} AS average_delivery_minutes,
  CAST(late AS BIGINT) AS late_orders, {pct('late', 'n')} AS pct_late FROM g
"""

FUNNEL_DROPOFF = LEDGER_CTE + f"""
, f AS (SELECT app_session_id,
          coalesce(bool_or(pageview_url = '/home-page'), false) AS home, coalesce(bool_or(pageview_url = '/search'), false) AS search,
          coalesce(bool_or(pageview_url = '/restaurants'), false) AS rest, coalesce(bool_or(pageview_url = '/menu'), false) AS menu,
          coalesce(bool_or(pageview_url = '/cart'), false) AS cart
        FROM app_pageviews GROUP BY app_session_id),
x AS (SELECT s.device_type,
        CASE WHEN cart THEN 'cart' WHEN menu THEN 'menu' WHEN rest THEN 'restaurants' WHEN search THEN 'search'
             WHEN home THEN 'home' ELSE 'other pages' END AS deepest_stage
      FROM s JOIN f ON s.app_session_id = f.app_session_id
      WHERE s.app_session_id NOT IN (SELECT app_session_id FROM ledger WHERE order_status = 'Completed')),
g AS (SELECT device_type, deepest_stage, count(*) AS n FROM x GROUP BY 1, 2),
t AS (SELECT device_type, deepest_stage, n, sum(n) OVER (PARTITION BY device_type) AS total FROM g)
SELECT device_type, deepest_stage, CAST(n AS BIGINT) AS sessions, {pct('n', 'total')} AS pct_of_device FROM t
"""

RIDER_CITY_LOAD = LEDGER_CTE + f"""
, d AS (SELECT delivery_agent_id, count(DISTINCT order_id) AS n FROM ledger
        WHERE order_status = 'Completed' AND delivery_agent_id IS NOT NULL GROUP BY 1),
g AS (SELECT a.city, count(*) AS riders, count(d.n) AS active, coalesce(sum(d.n), 0) AS deliveries
      FROM delivery_agents a LEFT JOIN d ON a.delivery_agent_id = d.delivery_agent_id GROUP BY a.city)
SELECT city, CAST(riders AS BIGINT) AS riders, CAST(active AS BIGINT) AS active_riders,
  CAST(deliveries AS BIGINT) AS deliveries, {ratio('deliveries', 'active')} AS deliveries_per_active_rider,
  {pct('riders - active', 'riders')} AS idle_rider_pct FROM g
"""

PAGE_TRANSITIONS = f"""
WITH v AS (
  SELECT DISTINCT app_pageview_id, app_session_id, created_at,
    regexp_replace(lower(split_part(pageview_url, '?', 1)), '/+$', '') AS page
  FROM app_pageviews WHERE pageview_url IS NOT NULL),
m AS (
  SELECT app_session_id, page AS from_page,
    lead(page) OVER (PARTITION BY app_session_id ORDER BY created_at, app_pageview_id) AS to_page FROM v),
g AS (SELECT from_page, to_page, count(*) AS n, count(DISTINCT app_session_id) AS sessions FROM m GROUP BY ALL),
t AS (SELECT *, sum(n) OVER (PARTITION BY from_page) AS total FROM g)
SELECT from_page, to_page, n AS transitions, sessions, {pct('n', 'total')} AS share_pct FROM t
"""

CHANNEL_ATTRIBUTION = LEDGER_CTE + """
, d AS (SELECT app_session_id, coalesce(sum(gross_platform_revenue_per_order), 0) AS rev FROM ledger
        WHERE order_status = 'Completed' GROUP BY app_session_id),
v AS (
  SELECT s.app_session_id, s.user_id, s.created_at, d.rev,
    CASE WHEN utm_source IN ('facebook', 'instagram', 'google') THEN 'paid_traffic'
         WHEN utm_source IN ('email', 'notification') THEN 'brand_driven' ELSE 'organic' END AS traffic_source,
    count(d.app_session_id) OVER (PARTITION BY s.user_id ORDER BY s.created_at, s.app_session_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS path
  FROM s LEFT JOIN d ON s.app_session_id = d.app_session_id WHERE s.user_id IS NOT NULL),
p AS (SELECT *, sum(rev) OVER w AS path_rev, count(*) OVER w AS path_n, count(rev) OVER w AS closing FROM v
      WINDOW w AS (PARTITION BY user_id, path))
SELECT traffic_source, count(rev) AS closing_sessions, count(*) - count(rev) AS assisting_sessions,
  CAST(coalesce(sum(rev), 0) AS DOUBLE) AS closing_revenue, sum(CAST(path_rev AS DOUBLE) / path_n) AS shared_revenue
FROM p WHERE closing > 0 GROUP BY traffic_source
"""

CROSS_RESTAURANT_COMBOS = LEDGER_CTE + """
, i AS (SELECT DISTINCT * FROM order_items),
l AS (SELECT i.food_item_id, i.quantity, ledger.app_session_id FROM i JOIN ledger ON i.order_id = ledger.order_id
      WHERE order_status = 'Completed'),
u AS (SELECT l.food_item_id, m.restaurant_id, r.city, sum(quantity) AS units
      FROM l JOIN menu m ON l.food_item_id = m.food_item_id JOIN restaurants r ON m.restaurant_id = r.restaurant_id GROUP BY ALL),
b AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY units DESC, food_item_id) = 1),
x AS (SELECT DISTINCT b.city, b.food_item_id, s.user_id FROM b JOIN l ON b.food_item_id = l.food_item_id
      JOIN s ON l.app_session_id = s.app_session_id WHERE s.user_id IS NOT NULL),
p AS (SELECT x.city, x.food_item_id AS food_item_id_1, y.food_item_id AS food_item_id_2, count(*) AS customers
      FROM x JOIN x AS y ON x.city = y.city AND x.user_id = y.user_id AND x.food_item_id < y.food_item_id GROUP BY ALL)
SELECT city, row_number() OVER (PARTITION BY city ORDER BY customers DESC, food_item_id_1, food_item_id_2) AS combo_rank,
  food_item_id_1, food_item_id_2, customers FROM p QUALIFY combo_rank <= 10
"""

# States the order's status at every time at which it could have changed, and keeps the changes.
ORDER_STATUS_HISTORY = """
WITH o AS (SELECT DISTINCT * FROM food_orders),
c AS (SELECT o.order_id, greatest(c.created_at, o.order_time) AS since, coalesce(c.food_rescue_availed = 'Yes', false) AS yes
      FROM order_items_cancelled c JOIN o ON c.order_id = o.order_id),
t AS (SELECT order_id, order_time AS since FROM o UNION SELECT order_id, since FROM c),
st AS (SELECT t.order_id, t.since, CASE WHEN count(c.order_id) = 0 THEN 'Completed' WHEN bool_or(c.yes) THEN 'Food Rescue Availed'
                                ELSE 'Cancelled' END AS status
       FROM t LEFT JOIN c ON t.order_id = c.order_id AND c.since <= t.since GROUP BY t.order_id, t.since),
ch AS (SELECT * FROM st QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY since))
SELECT ch.order_id, since AS valid_from, lead(since) OVER (PARTITION BY ch.order_id ORDER BY since) AS valid_to, status AS order_status,
  CAST(CASE status WHEN 'Completed' THEN 0.25 * total_price + delivery_fee_paid ELSE 0 END AS DECIMAL(16,4))
    AS gross_platform_revenue_per_order,
  CAST(CASE status WHEN 'Completed' THEN 0 WHEN 'Cancelled' THEN total_price + delivery_fee_paid
                   ELSE 0.50 * (total_price + delivery_fee_paid) END AS DECIMAL(16,4)) AS loss_per_order
FROM ch JOIN o ON ch.order_id = o.order_id
"""

STREAMING_CART_REMINDERS = """
WITH c AS (SELECT app_session_id, min(created_at) AS at FROM app_pageviews WHERE pageview_url = '/cart' GROUP BY app_session_id)
SELECT DISTINCT s.app_session_id, s.user_id, c.at AS cart_viewed_at, c.at + INTERVAL 30 MINUTE AS reminder_at
FROM app_sessions s JOIN c ON s.app_session_id = c.app_session_id WHERE s.user_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM food_orders o WHERE o.app_session_id = s.app_session_id AND o.order_time <= c.at + INTERVAL 30 MINUTE)
"""

WEEKLY_TOP_CUISINE = LEDGER_CTE + f"""
, w AS (SELECT CAST(date_trunc('week', order_time) AS DATE) AS week_start, cuisine, sum(0.25 * total_price) AS commission, count(*) AS n
        FROM ledger JOIN restaurants r ON ledger.restaurant_id = r.restaurant_id
        WHERE order_status = 'Completed' AND cuisine IS NOT NULL GROUP BY ALL),
t AS (SELECT *, sum(commission) OVER (PARTITION BY week_start) AS total FROM w)
SELECT week_start, cuisine, CAST(commission AS DOUBLE) AS commission, n AS completed_orders,
  {pct('commission', 'total')} AS commission_share_pct
FROM t QUALIFY row_number() OVER (PARTITION BY week_start ORDER BY commission DESC, n DESC, cuisine) = 1
"""

GOLD_TRIAL_CANDIDATES = LEDGER_CTE + """
, b AS (SELECT user_id, count(DISTINCT order_id) AS n, sum(rev) AS clv,
          coalesce(sum(CASE WHEN total_price > 199 THEN delivery_fee_paid END), 0) AS fees
        FROM uso WHERE order_status = 'Completed' AND gold_member IS DISTINCT FROM 'Yes' GROUP BY user_id HAVING n > 1)
SELECT CAST(rank() OVER (ORDER BY clv DESC NULLS LAST) AS INT) AS ranking, user_id, n AS completed_orders,
  CAST(clv AS DOUBLE) AS platform_clv, CAST(fees AS DOUBLE) AS waivable_fees FROM b
"""

LEDGER_RATE_SCENARIOS = LEDGER_CTE + """
, c3 AS (SELECT CAST(unnest([0.20, 0.25, 0.30]) AS DECIMAL(3,2)) AS commission_rate),
r3 AS (SELECT CAST(unnest([0.40, 0.50, 0.60]) AS DECIMAL(3,2)) AS rescue_loss_rate),
x AS (SELECT *, total_price + delivery_fee_paid AS gross FROM ledger, c3, r3)
SELECT commission_rate, rescue_loss_rate,
  CAST(coalesce(sum(CASE WHEN order_status = 'Completed' THEN commission_rate * total_price + delivery_fee_paid END), 0) AS DOUBLE)
    AS gross_platform_revenue,
  CAST(coalesce(sum(CASE order_status WHEN 'Cancelled' THEN gross WHEN 'Completed' THEN 0 ELSE rescue_loss_rate * gross END), 0) AS DOUBLE)
    AS total_loss,
  CAST(coalesce(sum(CASE WHEN order_status = 'Food Rescue Availed' THEN (1 - rescue_loss_rate) * gross END), 0) AS DOUBLE) AS loss_avoided
FROM x GROUP BY ALL
"""

# Query name -> SQL, for every report whose result the SQL states exactly.
BY_QUERY: dict[str, str] = {
    "gold_trial_candidates": GOLD_TRIAL_CANDIDATES,
    "ledger_rate_scenarios": LEDGER_RATE_SCENARIOS,
    "page_transitions": PAGE_TRANSITIONS,
    "channel_attribution": CHANNEL_ATTRIBUTION,
    "cross_restaurant_combos": CROSS_RESTAURANT_COMBOS,
    "order_status_history": ORDER_STATUS_HISTORY,
    "streaming_cart_reminders": STREAMING_CART_REMINDERS,
    "weekly_top_cuisine": WEEKLY_TOP_CUISINE,
    "cancellation_rollup": CANCELLATION_ROLLUP,
    "order_ledger": ORDER_LEDGER,
    "user_session_orders": USER_SESSION_ORDERS,
    "city_performance": CITY_PERFORMANCE,
    "rescue_impact": RESCUE_IMPACT,
    "monthly_trend": MONTHLY_TREND,
    "monthly_buyers": MONTHLY_BUYERS,
    "active_user_growth": ACTIVE_USER_GROWTH,
    "growth_averages": GROWTH_AVERAGES,
    "active_user_forecast": ACTIVE_USER_FORECAST,
    "traffic_source_performance": TRAFFIC_SOURCE_PERFORMANCE,
    "session_stage_flags": SESSION_STAGE_FLAGS,
    "cart_sessions": CART_SESSIONS,
    "pageview_funnel": PAGEVIEW_FUNNEL,
    "device_performance": DEVICE_PERFORMANCE,
    "device_source_conversion": DEVICE_SOURCE_CONVERSION,
    "cart_size_delivery": CART_SIZE_DELIVERY,
    "weekday_hour_sessions": WEEKDAY_HOUR_SESSIONS,
    "busiest_hours": BUSIEST_HOURS,
    "rider_delivery_ranks": RIDER_DELIVERY_RANKS,
    "rider_underutilisation": RIDER_UNDERUTILISATION,
    "user_activity_counts": USER_ACTIVITY_COUNTS,
    "user_segments": USER_SEGMENTS,
    "customer_rfm": CUSTOMER_RFM,
    "customer_rfm_scores": CUSTOMER_RFM_SCORES,
    "items_per_order": ITEMS_PER_ORDER,
    "membership_comparison": MEMBERSHIP_COMPARISON,
    "order_value_wallet": ORDER_VALUE_WALLET,
    "restaurant_shares": RESTAURANT_SHARES,
    "top_restaurants_by_city": TOP_RESTAURANTS_BY_CITY,
    "top_rated_restaurants": TOP_RATED_RESTAURANTS,
    "primary_products": PRIMARY_PRODUCTS,
    "meal_pairings": MEAL_PAIRINGS,
    "top_dishes_by_city": TOP_DISHES_BY_CITY,
    "delivery_time_percentiles": DELIVERY_TIME_PERCENTILES,
    "payment_mode_monthly": PAYMENT_MODE_MONTHLY,
    "cuisine_performance": CUISINE_PERFORMANCE,
    "rescue_monthly_savings": RESCUE_MONTHLY_SAVINGS,
    "new_vs_repeat_buyers": NEW_VS_REPEAT_BUYERS,
    "user_cohort_retention": USER_COHORT_RETENTION,
    "first_order_channel": FIRST_ORDER_CHANNEL,
    "repeat_order_gaps": REPEAT_ORDER_GAPS,
    "abandoned_cart_users": ABANDONED_CART_USERS,
    "session_summary": SESSION_SUMMARY,
    "city_monthly_revenue": CITY_MONTHLY_REVENUE,
    "restaurant_monthly_performance": RESTAURANT_MONTHLY_PERFORMANCE,
    "rider_monthly_deliveries": RIDER_MONTHLY_DELIVERIES,
    "gold_fee_audit": GOLD_FEE_AUDIT,
    "refund_reconciliation": REFUND_RECONCILIATION,
    "raw_table_profile": RAW_TABLE_PROFILE,
    "dedupe_raw_tables": DEDUPE_RAW_TABLES,
    "orphan_reference_report": ORPHAN_REFERENCE_REPORT,
    "order_integrity_check": ORDER_INTEGRITY_CHECK,
    "streaming_hourly_sessions": STREAMING_HOURLY_SESSIONS,
    "streaming_daily_revenue": STREAMING_DAILY_REVENUE,
    "payment_mode_cancellations": PAYMENT_MODE_CANCELLATIONS,
    "rating_band_performance": RATING_BAND_PERFORMANCE,
    "hourly_delivery_performance": HOURLY_DELIVERY_PERFORMANCE,
    "funnel_dropoff": FUNNEL_DROPOFF,
    "rider_city_load": RIDER_CITY_LOAD,
}

# Single steps of the reports (dabba.plans.steps).
_COMPLETED_SIDES = """
, sides AS (SELECT order_id, food_item_id AS side_food_item_id FROM (SELECT DISTINCT * FROM order_items)
            WHERE is_primary_item = 'No')
"""

PROJECT_COLUMNS = LEDGER_CTE + """
SELECT order_id, order_status, CAST(year(order_time) AS INT) AS order_year, CAST(month(order_time) AS INT) AS order_month,
  total_price + delivery_fee_paid AS gross_order_value FROM ledger
"""

FILTER_COMPARE = LEDGER_CTE + """
SELECT order_id, order_time, order_status FROM ledger WHERE order_time < TIMESTAMP '2024-11-01 00:00:00'
"""

FILTER_BOOLEAN = LEDGER_CTE + """
SELECT order_id, order_time FROM ledger
WHERE order_status = 'Completed' AND NOT (year(order_time) = 2025 AND month(order_time) = 7)
"""

FILTER_IN_LIST = """
SELECT DISTINCT app_session_id, utm_source FROM app_sessions WHERE utm_source IN ('facebook', 'instagram', 'google')
"""

FILTER_BETWEEN = LEDGER_CTE + """
SELECT order_id, sales_quantity FROM ledger WHERE order_status = 'Completed' AND sales_quantity BETWEEN 2 AND 4
"""

FILTER_NULL = """
SELECT DISTINCT app_session_id, created_at, utm_source, device_type FROM app_sessions WHERE user_id IS NULL
"""

CASE_BUCKET = LEDGER_CTE + """
SELECT order_id, sales_quantity,
  CASE WHEN sales_quantity = 1 THEN 'Single Item' WHEN sales_quantity BETWEEN 2 AND 4 THEN 'Medium Size Cart'
       WHEN sales_quantity >= 5 THEN 'Big Cart' ELSE 'Error' END AS order_cart_size
FROM ledger WHERE order_status = 'Completed'
"""

SCALAR_SUBQUERY_FILTER = """
SELECT restaurant_id, number_of_reviews FROM restaurants
WHERE number_of_reviews > (SELECT avg(number_of_reviews) FROM restaurants)
"""

JOIN_PREAGGREGATED = LEDGER_CTE + """
, u AS (SELECT order_id, sum(quantity) AS items_count FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id)
SELECT l.order_id, l.order_status, CAST(u.items_count AS BIGINT) AS items_count
FROM ledger l LEFT JOIN u ON l.order_id = u.order_id
"""

JOIN_EXISTENCE_FLAG = """
WITH s AS (SELECT DISTINCT app_session_id, device_type FROM app_sessions),
c AS (SELECT DISTINCT app_session_id FROM app_pageviews WHERE pageview_url = '/cart')
SELECT s.app_session_id, s.device_type, c.app_session_id IS NOT NULL AS reached_cart
FROM s LEFT JOIN c ON s.app_session_id = c.app_session_id
"""

JOIN_LEFT_ON_FILTER = LEDGER_CTE + _COMPLETED_SIDES + """
SELECT l.order_id, l.primary_product_id, s.side_food_item_id
FROM ledger l LEFT JOIN sides s ON l.order_id = s.order_id WHERE l.order_status = 'Completed'
"""

JOIN_INEQUALITY_RESIDUAL = LEDGER_CTE + _COMPLETED_SIDES + """
SELECT l.order_id, l.primary_product_id, s.side_food_item_id
FROM ledger l JOIN sides s ON l.order_id = s.order_id AND s.side_food_item_id <> l.primary_product_id
WHERE l.order_status = 'Completed'
"""

AGG_COUNT = LEDGER_CTE + """
SELECT CAST(year(order_time) AS INT) AS year, CAST(month(order_time) AS INT) AS month,
  CAST(count(order_id) AS BIGINT) AS order_count
FROM ledger WHERE order_status = 'Completed' GROUP BY 1, 2
"""

MATH_ARITHMETIC = """
SELECT DISTINCT order_id, total_price + delivery_fee_paid AS gross_order_value, 0.25 * total_price AS commission,
  0.25 * total_price + delivery_fee_paid AS commission_and_fee
FROM food_orders
"""

STEPS: dict[str, str] = {
    "table_scan": "SELECT * FROM food_orders",
    "shared_view": ORDER_LEDGER,
    "project_columns": PROJECT_COLUMNS,
    "filter_compare": FILTER_COMPARE,
    "filter_boolean": FILTER_BOOLEAN,
    "filter_in_list": FILTER_IN_LIST,
    "filter_between": FILTER_BETWEEN,
    "filter_null": FILTER_NULL,
    "case_bucket": CASE_BUCKET,
    "scalar_subquery_filter": SCALAR_SUBQUERY_FILTER,
    "join_preaggregated": JOIN_PREAGGREGATED,
    "join_existence_flag": JOIN_EXISTENCE_FLAG,
    "join_left_on_filter": JOIN_LEFT_ON_FILTER,
    "join_inequality_residual": JOIN_INEQUALITY_RESIDUAL,
    "agg_count": AGG_COUNT,
    "math_arithmetic": MATH_ARITHMETIC,
}
