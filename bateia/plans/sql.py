"""Reference implementation of the layers in DuckDB SQL, run over source table views to get expected test results.

`LAYER_CTES` opens a WITH clause that defines `silver` and `gold`. `amount` holds line revenue as a decimal
so that sums are exact; `exact_revenue` preserves that precision for queries that re-aggregate Gold.
"""

from bateia.schemas import GOLD_COLUMNS, SALE_COLUMNS, SILVER_COLUMNS

SALE = ", ".join(SALE_COLUMNS)
SILVER = ", ".join(SILVER_COLUMNS)
GOLD = ", ".join(GOLD_COLUMNS)
REVENUE = "CAST(sum(amount) AS DOUBLE)"
UNITS = "CAST(sum(quantidade) AS BIGINT)"

_DATE_PARTS = "list_filter([ano, mes, dia], lambda part: part IS NOT NULL)"
SALE_DATE = f"""CASE WHEN {_DATE_PARTS}[1] BETWEEN 1000 AND 9999
    THEN try(make_date({_DATE_PARTS}[1], coalesce({_DATE_PARTS}[2], 1), coalesce({_DATE_PARTS}[3], 1))) END"""
SALE_TIME = """CASE WHEN regexp_full_match(horario, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    THEN CAST('1970-01-01 ' || horario AS TIMESTAMP) END"""
LATEST_FIRST = "data DESC NULLS LAST, horario DESC NULLS LAST, uf_cliente NULLS LAST"


def build_cleaned_subquery(source: str) -> str:
    """Build a subquery that cleans the sales in `source`, passes other columns through and adds `amount`."""
    return f"""(
        SELECT sale.* REPLACE (
                {SALE_TIME} AS horario,
                estados.sigla AS uf_cliente,
                coalesce(categoria_produto, listed.categoria) AS categoria_produto,
                TRY_CAST(quantidade AS INTEGER) AS quantidade,
                TRY_CAST(idade_cliente AS INTEGER) AS idade_cliente,
                TRY_CAST(avaliacao AS INTEGER) AS avaliacao),
            {SALE_DATE} AS data,
            sale.horario AS raw_time,
            sale.quantidade AS raw_quantity,
            TRY_CAST(sale.quantidade AS INTEGER) * CAST(preco_unitario AS DECIMAL(24, 4)) AS amount
        FROM {source} AS sale
        LEFT JOIN estados ON estados.nome = sale.uf_cliente
        LEFT JOIN produtos_categorias AS listed ON listed.produto = sale.produto)"""


def build_kpi_subquery(source: str, condition: str = "true") -> str:
    """Build a subquery that computes Gold KPIs from the cleaned rows in `source` that match `condition`."""
    return f"""(
        SELECT data, categoria_produto, produto, {UNITS} AS total_itens_vendidos, {REVENUE} AS faturamento_total,
            count(id_venda) AS qtd_pedidos, sum(amount) AS exact_revenue
        FROM {source} WHERE {condition} GROUP BY ALL)"""


LAYER_CTES = f"WITH RECURSIVE silver AS {build_cleaned_subquery('vendas_bronze')}, gold AS {build_kpi_subquery('silver')}"

DRIFTED_AS_BRONZE = r"""(
    SELECT * REPLACE (
            CASE WHEN regexp_full_match(trim(quantidade, ' '), '[+-]?[0-9]+')
                THEN TRY_CAST(quantidade AS BIGINT) END AS quantidade,
            CASE WHEN regexp_full_match(trim(preco_unitario, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN CAST(preco_unitario AS DOUBLE) END AS preco_unitario),
        CAST(NULL AS BIGINT) AS avaliacao
    FROM vendas_drift)"""

SILVER_SALES = f"{LAYER_CTES} SELECT {SILVER} FROM silver"

SILVER_FROM_CHANGED_LAYOUT = (
    f"SELECT {SILVER} FROM {build_cleaned_subquery(DRIFTED_AS_BRONZE)}"
)

SALE_DATES = f"""
SELECT id_venda, ano, mes, dia, {SALE_DATE} AS data,
    CASE WHEN ano BETWEEN 1000 AND 9999 THEN try(make_date(ano, mes, dia)) END AS strict_date
FROM vendas_bronze"""

SALE_TIMES = (
    f"SELECT id_venda, horario AS raw_value, {SALE_TIME} AS horario FROM vendas_bronze"
)

DATED_BRONZE = (
    f"SELECT * EXCLUDE (ano, mes, dia), {SALE_DATE} AS data FROM vendas_bronze"
)

BRONZE_IN_SILVER_LAYOUT = f"""
SELECT {SILVER} FROM (
    SELECT * REPLACE (
            {SALE_TIME} AS horario,
            TRY_CAST(quantidade AS INTEGER) AS quantidade,
            TRY_CAST(idade_cliente AS INTEGER) AS idade_cliente,
            TRY_CAST(avaliacao AS INTEGER) AS avaliacao),
        {SALE_DATE} AS data
    FROM vendas_bronze)"""

STATE_CODES = """
SELECT id_venda, uf_cliente AS raw_value, sigla AS uf_cliente
FROM vendas_bronze LEFT JOIN estados ON nome = vendas_bronze.uf_cliente"""

FILLED_CATEGORIES = """
SELECT id_venda, produto, categoria_produto AS raw_value, coalesce(categoria_produto, categoria) AS categoria_produto
FROM vendas_bronze LEFT JOIN produtos_categorias USING (produto)"""

GOLD_DAILY_KPIS = f"{LAYER_CTES} SELECT {GOLD} FROM gold"

PRODUCT_KPIS = f"""{LAYER_CTES}
SELECT categoria_produto, produto, {UNITS} AS total_itens_vendidos, {REVENUE} AS faturamento_total,
    count(id_venda) AS qtd_pedidos
FROM silver GROUP BY ALL"""

CUSTOMERS = f"""(
    SELECT id_cliente, first(uf_cliente ORDER BY {LATEST_FIRST}) AS estado, min(data) AS first_purchase,
        max(data) AS last_purchase, count(DISTINCT id_venda) AS orders, {REVENUE} AS revenue
    FROM silver WHERE id_cliente IS NOT NULL GROUP BY id_cliente)"""

PRODUCT_ALIAS_GROUPS = """
WITH RECURSIVE pairs AS (
    SELECT id_produto, produto, count(*) AS line_count FROM vendas_bronze
    WHERE id_produto IS NOT NULL AND trim(produto, ' ') <> '' GROUP BY ALL),
links AS (SELECT DISTINCT a.id_produto AS one, b.id_produto AS other FROM pairs a JOIN pairs b USING (produto)),
reached AS (
    SELECT one, other FROM links
    UNION
    SELECT reached.one, links.other FROM reached JOIN links ON links.one = reached.other),
groups AS (SELECT one AS id_produto, min(other) AS group_id FROM reached GROUP BY one)
SELECT id_produto, produto, line_count, group_id, min(categoria) OVER (PARTITION BY group_id) AS group_category
FROM pairs JOIN groups USING (id_produto) LEFT JOIN produtos_categorias USING (produto)"""

CUSTOMER_IDENTITY_GROUPS = """
WITH RECURSIVE seen AS (
    SELECT DISTINCT id_cliente, nullif(lower(trim(nome_cliente, ' ')), '') AS name,
        nullif(lower(trim(cidade_cliente, ' ')), '') AS city
    FROM vendas_bronze WHERE id_cliente IS NOT NULL),
links AS (SELECT DISTINCT a.id_cliente AS one, b.id_cliente AS other FROM seen a JOIN seen b USING (name, city)),
reached AS (
    SELECT id_cliente AS one, id_cliente AS other FROM seen
    UNION
    SELECT reached.one, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT one AS id_cliente, min(other) AS person_id, count(*) AS accounts FROM reached GROUP BY one"""
