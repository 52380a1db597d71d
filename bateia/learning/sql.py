"""DuckDB SQL reference implementation of the customer features, used for comparison in tests."""

from bateia.plans.sql import LAYER_CTES, REVENUE

CUSTOMER_FEATURES = f"""{LAYER_CTES},
lines AS (SELECT * FROM silver WHERE id_cliente IS NOT NULL AND data BETWEEN DATE '2023-01-01' AND DATE '2024-03-21'),
totals AS (
    SELECT id_cliente, CAST(DATE '2024-03-21' - max(data) AS INTEGER) AS recency_days,
        count(DISTINCT id_venda) AS orders, {REVENUE} AS revenue,
        avg(avaliacao) FILTER (avaliacao BETWEEN 1 AND 5) AS mean_rating
    FROM lines GROUP BY id_cliente),
gaps AS (
    SELECT id_cliente, CAST(max(gap) AS INTEGER) AS longest_gap_days
    FROM (SELECT id_cliente, data - lag(data) OVER (PARTITION BY id_cliente ORDER BY data) AS gap
        FROM (SELECT DISTINCT id_cliente, data FROM lines))
    GROUP BY id_cliente),
favourites AS (
    SELECT id_cliente, categoria_produto AS favourite_category
    FROM lines WHERE categoria_produto IS NOT NULL GROUP BY id_cliente, categoria_produto
    QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY count(*) DESC, categoria_produto) = 1)
SELECT id_cliente, recency_days, orders, revenue, longest_gap_days, mean_rating, favourite_category
FROM totals JOIN gaps USING (id_cliente) LEFT JOIN favourites USING (id_cliente)"""
