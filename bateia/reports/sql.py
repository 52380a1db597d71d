"""DuckDB reference queries for the reports with default parameters, used in tests."""

from bateia.plans.sql import CUSTOMERS, GOLD, LAYER_CTES, REVENUE, SILVER, UNITS
from bateia.quality.sql import FRESHNESS

_MONTH = "CAST(date_trunc('month', data) AS DATE)"
_KPIS = f"{UNITS} AS total_itens_vendidos, {REVENUE} AS faturamento_total, count(id_venda) AS qtd_pedidos"

# Average order value, rounded half away from zero to cents. Uses integers because DuckDB divides decimals as doubles.
_DISTINCT_SALES = "nullif(count(DISTINCT id_venda), 0)"
_AVERAGE_TICKET = f"""CAST(sign(sum(amount)) * ((CAST(abs(sum(amount)) * 10000 AS HUGEINT) + 50 * {_DISTINCT_SALES}) // (100 * {_DISTINCT_SALES}))
    AS DOUBLE) / 100 AS ticket_medio, count(DISTINCT id_venda) AS total_pedidos"""

TOP_PRODUCTS_THIS_MONTH = f"""{LAYER_CTES}
SELECT produto, categoria_produto, CAST(sum(exact_revenue) AS DOUBLE) AS receita_total,
    CAST(sum(total_itens_vendidos) AS BIGINT) AS unidades_vendidas, CAST(sum(qtd_pedidos) AS BIGINT) AS num_pedidos
FROM gold WHERE data >= DATE '2024-03-01' GROUP BY produto, categoria_produto
ORDER BY round(sum(exact_revenue), 2) DESC NULLS LAST, produto NULLS LAST, categoria_produto NULLS LAST LIMIT 10"""

DAILY_REVENUE_BY_REGION = f"""{LAYER_CTES}
SELECT data, regiao_cliente, {REVENUE} AS faturamento, count(DISTINCT id_cliente) AS clientes_unicos
FROM silver WHERE data BETWEEN DATE '2024-01-01' AND DATE '2024-01-31' GROUP BY data, regiao_cliente
ORDER BY data, faturamento DESC NULLS LAST, regiao_cliente NULLS LAST"""

AVERAGE_TICKET_BY_CHANNEL = f"""{LAYER_CTES}
SELECT canal_venda, {_AVERAGE_TICKET} FROM silver WHERE data >= DATE '2024-02-20' GROUP BY canal_venda
ORDER BY ticket_medio DESC NULLS LAST, canal_venda NULLS LAST"""

REFRESHED_REPORTS = f"""
SELECT 'top_products_this_month' AS report, * FROM ({TOP_PRODUCTS_THIS_MONTH})
UNION ALL BY NAME SELECT 'daily_revenue_by_region' AS report, * FROM ({DAILY_REVENUE_BY_REGION})
UNION ALL BY NAME SELECT 'average_ticket_by_channel' AS report, * FROM ({AVERAGE_TICKET_BY_CHANNEL})
UNION ALL BY NAME SELECT 'check_freshness' AS report, * FROM ({FRESHNESS})"""

CUSTOMERS_BY_STATE = f"""{LAYER_CTES}
SELECT estado, count(*) AS total_clientes FROM {CUSTOMERS} GROUP BY estado
ORDER BY total_clientes DESC, estado NULLS LAST"""

GOLD_MONTHLY_ROLLUP = f"""{LAYER_CTES},
dated AS (SELECT *, {_MONTH} AS sale_month FROM silver WHERE data IS NOT NULL)
SELECT 'product' AS grain, sale_month, categoria_produto, produto, {_KPIS} FROM dated GROUP BY ALL
UNION ALL SELECT 'category', sale_month, categoria_produto, NULL, {_KPIS} FROM dated GROUP BY ALL
UNION ALL SELECT 'month', sale_month, NULL, NULL, {_KPIS} FROM dated GROUP BY ALL
UNION ALL SELECT 'total', NULL, NULL, NULL, {_KPIS} FROM dated HAVING count(*) > 0"""

_ORDERS = "count(id_venda) AS qtd_pedidos, count(DISTINCT id_venda) AS unique_orders"
GOLD_UNIQUE_ORDERS = f"""{LAYER_CTES}
SELECT 'product' AS grain, data, categoria_produto, produto, {_ORDERS} FROM silver GROUP BY ALL
UNION ALL SELECT 'category', data, categoria_produto, NULL, {_ORDERS} FROM silver GROUP BY ALL
UNION ALL SELECT 'day', data, NULL, NULL, {_ORDERS} FROM silver GROUP BY ALL"""

TOP_PRODUCTS_BY_MONTH_AND_STATE = f"""{LAYER_CTES},
totals AS (
    SELECT {_MONTH} AS sale_month, uf_cliente, produto, sum(amount) AS amount, {UNITS} AS units
    FROM silver WHERE data IS NOT NULL GROUP BY ALL)
SELECT sale_month, uf_cliente,
    CAST(row_number() OVER (PARTITION BY sale_month, uf_cliente
        ORDER BY round(amount, 2) DESC NULLS LAST, produto NULLS LAST) AS INTEGER) AS product_rank,
    produto, CAST(amount AS DOUBLE) AS revenue, units
FROM totals QUALIFY product_rank <= 10"""

CATEGORY_REVENUE_GROWTH = f"""{LAYER_CTES},
months AS (
    SELECT {_MONTH} AS sale_month, categoria_produto, {REVENUE} AS revenue
    FROM silver WHERE data IS NOT NULL GROUP BY ALL)
SELECT now.*, m.revenue AS previous_month, y.revenue AS previous_year,
    CASE WHEN round(m.revenue, 2) <> 0 THEN now.revenue / m.revenue END AS month_ratio,
    CASE WHEN round(y.revenue, 2) <> 0 THEN now.revenue / y.revenue END AS year_ratio
FROM months now
LEFT JOIN months m ON m.categoria_produto IS NOT DISTINCT FROM now.categoria_produto
    AND m.sale_month = now.sale_month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.categoria_produto IS NOT DISTINCT FROM now.categoria_produto
    AND y.sale_month = now.sale_month - INTERVAL 12 MONTH"""

ROLLING_TICKET_BY_CHANNEL = f"""{LAYER_CTES},
days AS (SELECT CAST(unnest(generate_series(DATE '2023-01-31', DATE '2024-03-21', INTERVAL 1 DAY)) AS DATE) AS as_of)
SELECT as_of, canal_venda, {REVENUE} AS revenue, count(DISTINCT id_venda) AS orders,
    {REVENUE} / {_DISTINCT_SALES} AS average_ticket
FROM days JOIN silver ON data BETWEEN as_of - 30 AND as_of GROUP BY as_of, canal_venda"""

CHANNEL_ORIGIN_PAYMENT_CUBE = f"""{LAYER_CTES}
SELECT CAST(grouping(canal_venda, origem_venda, metodo_pagamento) AS INTEGER) AS rolled_up,
    canal_venda, origem_venda, metodo_pagamento, count(*) AS line_count, {REVENUE} AS revenue,
    count(DISTINCT id_venda) AS orders, count(DISTINCT id_cliente) AS customers
FROM silver GROUP BY CUBE (canal_venda, origem_venda, metodo_pagamento) HAVING count(*) > 0"""

PRODUCT_ABC_CLASSES = f"""{LAYER_CTES},
products AS (SELECT produto, sum(amount) AS amount FROM silver GROUP BY produto),
ranked AS (
    SELECT *, row_number() OVER best AS place, sum(amount) OVER best AS so_far, sum(amount) OVER () AS total
    FROM products WHERE round(amount, 2) > 0
    WINDOW best AS (ORDER BY round(amount, 2) DESC, produto NULLS LAST ROWS UNBOUNDED PRECEDING))
SELECT produto, CAST(amount AS DOUBLE) AS revenue, CAST(place AS INTEGER) AS product_rank,
    CAST(100 * so_far AS DOUBLE) / CAST(100 * total AS DOUBLE) AS cumulative_share,
    CASE WHEN so_far - amount < 0.80 * total THEN 'A' WHEN so_far - amount < 0.95 * total THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH items AS (
    SELECT DISTINCT id_venda, id_produto FROM vendas_bronze WHERE id_venda IS NOT NULL AND id_produto IS NOT NULL),
holding AS (SELECT id_produto, count(*) AS baskets FROM items GROUP BY id_produto),
pairs AS (
    SELECT a.id_produto, b.id_produto AS other_id_produto, count(*) AS baskets
    FROM items a JOIN items b ON a.id_venda = b.id_venda AND a.id_produto <> b.id_produto
    GROUP BY ALL HAVING count(*) >= 3)
SELECT pairs.*, pairs.baskets / one.baskets AS confidence,
    pairs.baskets * (SELECT count(DISTINCT id_venda) FROM items) / (one.baskets * other.baskets) AS lift
FROM pairs
JOIN holding one ON one.id_produto = pairs.id_produto
JOIN holding other ON other.id_produto = pairs.other_id_produto"""

REVENUE_AND_RATING_BY_DEMOGRAPHICS = f"""{LAYER_CTES}
SELECT categoria_produto, genero_cliente,
    CASE WHEN idade_cliente BETWEEN 1 AND 120 THEN idade_cliente // 10 * 10 END AS age_band,
    {REVENUE} AS revenue, count(DISTINCT id_cliente) AS customers,
    count(*) FILTER (avaliacao BETWEEN 1 AND 5) AS ratings,
    avg(avaliacao) FILTER (avaliacao BETWEEN 1 AND 5) AS mean_rating
FROM silver GROUP BY ALL"""

CUSTOMER_COHORT_RETENTION = f"""{LAYER_CTES},
lines AS (
    SELECT id_cliente, amount, {_MONTH} AS month, min({_MONTH}) OVER (PARTITION BY id_cliente) AS cohort_month
    FROM silver WHERE id_cliente IS NOT NULL AND data BETWEEN DATE '2023-01-01' AND DATE '2024-03-21'),
sizes AS (SELECT cohort_month, count(DISTINCT id_cliente) AS cohort_size FROM lines GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
    count(DISTINCT id_cliente) AS customers, cohort_size, customers / cohort_size AS retention, {REVENUE} AS revenue
FROM lines JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size"""

SALES_THIS_MONTH = (
    f"{LAYER_CTES} SELECT {SILVER} FROM silver WHERE data >= DATE '2024-03-01'"
)

SALES_IN_PERIOD = f"{LAYER_CTES} SELECT {SILVER} FROM silver WHERE data BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'"

RECENT_SALES = (
    f"{LAYER_CTES} SELECT {SILVER} FROM silver WHERE data >= DATE '2024-02-20'"
)

YESTERDAYS_SALES = (
    f"{LAYER_CTES} SELECT {SILVER} FROM silver WHERE data = DATE '2024-03-20'"
)

REVENUE_BY_STATE = f"""{LAYER_CTES}
SELECT uf_cliente, {REVENUE} AS faturamento, count(DISTINCT id_cliente) AS clientes_unicos FROM silver GROUP BY ALL"""

TICKET_BY_PAYMENT_METHOD = f"{LAYER_CTES} SELECT metodo_pagamento, {_AVERAGE_TICKET} FROM silver GROUP BY metodo_pagamento"

LINES_BY_ORIGIN = "SELECT origem_venda, count(*) AS line_count FROM vendas_bronze GROUP BY origem_venda"

TOP_CUSTOMERS = f"{LAYER_CTES} SELECT * FROM {CUSTOMERS} ORDER BY round(revenue, 2) DESC NULLS LAST, id_cliente LIMIT 100"

DAILY_PRODUCT_RANKING = f"""{LAYER_CTES}
SELECT {GOLD} FROM gold
ORDER BY data NULLS LAST, faturamento_total DESC NULLS LAST, categoria_produto NULLS LAST, produto NULLS LAST"""

CITIES_BY_REVENUE = f"""{LAYER_CTES}
SELECT cidade_cliente, {REVENUE} AS faturamento, count(DISTINCT id_cliente) AS clientes_unicos
FROM silver GROUP BY cidade_cliente ORDER BY faturamento DESC NULLS LAST, cidade_cliente NULLS LAST"""

# Exact results used to validate the sketch estimates.

MONTHLY_UNIQUE_CUSTOMERS = f"""{LAYER_CTES}
SELECT {_MONTH} AS sale_month, regiao_cliente, count(*) AS line_count, count(DISTINCT id_cliente) AS unique_customers
FROM silver WHERE data IS NOT NULL GROUP BY ALL"""

SORTED_ORDER_VALUES = f"""{LAYER_CTES}
SELECT canal_venda, list(value ORDER BY value) AS order_values
FROM (SELECT canal_venda, id_venda, {REVENUE} AS value FROM silver WHERE id_venda IS NOT NULL GROUP BY ALL)
WHERE value IS NOT NULL GROUP BY canal_venda"""

LINES_PER_CUSTOMER = """
SELECT id_cliente, count(*) AS line_count FROM vendas_bronze WHERE id_cliente IS NOT NULL GROUP BY id_cliente"""
