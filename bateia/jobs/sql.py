"""DuckDB reference queries that give the expected output of the batch jobs in tests."""

from bateia.jobs.labels import LABEL_COLUMNS
from bateia.plans.sql import (
    CUSTOMERS,
    DRIFTED_AS_BRONZE,
    GOLD,
    LAYER_CTES,
    REVENUE,
    SALE,
    SILVER,
    UNITS,
    build_cleaned_subquery,
    build_kpi_subquery,
)
from bateia.quality.sql import CATEGORY_GAPS
from bateia.schemas import SALE_COLUMNS, SILVER_COLUMNS
from bateia.sources.sql import (
    JSON_OBJECTS,
    PARSED_CSV,
    PARSED_JSON,
    REPAIRED_CSV,
    REPAIRED_JSON,
)

GOLD_WITH_UNNARROWED_QUANTITIES = f"""{LAYER_CTES}
SELECT data, categoria_produto, produto, CAST(sum(raw_quantity) AS BIGINT) AS total_itens_vendidos,
    CAST(sum(raw_quantity * CAST(preco_unitario AS DECIMAL(24, 4))) AS DOUBLE) AS faturamento_total,
    count(id_venda) AS qtd_pedidos
FROM silver GROUP BY ALL"""

GOLD_VERDICTS = f"""{LAYER_CTES},
dates AS (
    SELECT data, count(*) AS line_count, count(*) - count(categoria_produto) AS null_categories,
        count(*) - count(uf_cliente) AS null_states, count(DISTINCT (categoria_produto, produto)) AS gold_rows,
        {REVENUE} AS revenue
    FROM silver GROUP BY data)
SELECT data, line_count, null_categories, null_states,
    4 * null_categories <= line_count AND 4 * null_states <= line_count AS published,
    CASE WHEN published THEN gold_rows ELSE 0 END AS gold_rows, CASE WHEN published THEN revenue END AS revenue
FROM dates"""

LAYER_COUNTS = f"""{LAYER_CTES}
SELECT 'bronze' AS camada, count(*) AS total FROM vendas_bronze UNION ALL SELECT 'silver', count(*) FROM silver"""

EVOLVED_SILVER = f"""{LAYER_CTES}
SELECT {SILVER}, CAST(NULL AS VARCHAR) AS cupom, CAST(NULL AS DOUBLE) AS valor_frete FROM silver
UNION ALL
SELECT {SILVER}, cupom, valor_frete FROM {build_cleaned_subquery(DRIFTED_AS_BRONZE)}"""

BRONZE_FROM_CSV = (
    f"SELECT id_linha, {SALE}, recebido_em FROM {PARSED_CSV} WHERE status = 'accepted'"
)

BRONZE_FROM_JSON = (
    f"SELECT id_linha, {SALE}, recebido_em FROM {PARSED_JSON} WHERE status = 'accepted'"
)

GOLD_FROM_ALL_SOURCES = f"""
WITH sources AS (
    SELECT {SALE} FROM vendas_bronze
    UNION ALL SELECT {SALE} FROM {DRIFTED_AS_BRONZE}
    UNION ALL SELECT {SALE} FROM ({BRONZE_FROM_CSV})
    UNION ALL SELECT {SALE} FROM ({BRONZE_FROM_JSON}))
SELECT {GOLD} FROM {build_kpi_subquery(build_cleaned_subquery("sources"))}"""

GOLD_WITH_COMPLETED_CATEGORIES = f"""{LAYER_CTES},
added AS (
    SELECT produto, usual_category FROM ({CATEGORY_GAPS})
    WHERE status = 'missing' AND trim(produto, ' ') <> '' AND 2 * usual_rows > line_count - null_rows
        AND usual_category IN (SELECT categoria FROM produtos_categorias)),
refilled AS (
    SELECT silver.* REPLACE (coalesce(categoria_produto, usual_category) AS categoria_produto)
    FROM silver LEFT JOIN added USING (produto))
SELECT {GOLD} FROM {build_kpi_subquery("refilled")}"""

GOLD_CUSTOMERS = f"{LAYER_CTES} SELECT * FROM {CUSTOMERS}"

DEDUPLICATED_BRONZE = f"SELECT {SALE}, min(recebido_em) AS recebido_em, count(*) AS copies FROM vendas_bronze GROUP BY ALL"

GOLD_VERSIONS = f"""{LAYER_CTES},
lines AS (SELECT *, (data, categoria_produto, produto) AS key, CAST(recebido_em AS DATE) AS arrival FROM silver),
versions AS (
    SELECT key, arrival AS valid_from, lead(arrival) OVER (PARTITION BY key ORDER BY arrival) AS valid_to
    FROM (SELECT DISTINCT key, arrival FROM lines))
SELECT data, categoria_produto, produto, {UNITS} AS total_itens_vendidos, {REVENUE} AS faturamento_total,
    count(id_venda) AS qtd_pedidos, valid_from, valid_to
FROM versions JOIN lines ON lines.key IS NOT DISTINCT FROM versions.key AND arrival <= valid_from
GROUP BY ALL"""

GOLD_AT_END_OF_FEBRUARY = f"""{LAYER_CTES}
SELECT {GOLD} FROM {build_kpi_subquery("silver", "recebido_em < TIMESTAMP '2024-03-01'")}"""

QUARANTINED_ROWS = f"""{LAYER_CTES}
SELECT {SILVER}, concat_ws(',',
    CASE WHEN avaliacao NOT BETWEEN 1 AND 5 THEN 'avaliacao' END,
    CASE WHEN categoria_produto IS NULL THEN 'categoria_produto' END,
    CASE WHEN data IS NULL THEN 'data' END,
    CASE WHEN id_venda IS NULL THEN 'id_venda' END,
    CASE WHEN idade_cliente NOT BETWEEN 0 AND 120 THEN 'idade_cliente' END,
    CASE WHEN coalesce(preco_unitario, 0) <= 0 THEN 'preco_unitario' END,
    CASE WHEN coalesce(quantidade, 0) <= 0 THEN 'quantidade' END,
    CASE WHEN uf_cliente IS NULL THEN 'uf_cliente' END) AS failed_rules
FROM silver WHERE failed_rules <> ''"""

REVENUE_BY_MONTH_CATEGORY_AND_CHANNEL = f"""{LAYER_CTES}
SELECT CAST(date_trunc('month', data) AS DATE) AS sale_month, categoria_produto, canal_venda,
    count(*) AS line_count, {UNITS} AS units, {REVENUE} AS revenue
FROM silver GROUP BY ALL"""

ALL_OF_BRONZE = "SELECT * FROM vendas_bronze"

SILVER_WITH_MONTH = f"{LAYER_CTES} SELECT {SILVER}, CAST(date_trunc('month', data) AS DATE) AS sale_month FROM silver"

GOLD_DATES = f"{LAYER_CTES} SELECT DISTINCT data FROM gold ORDER BY data NULLS LAST"

REPLAYED_LINES = " UNION ALL ".join(
    f"""SELECT '{name}' AS source_format, id_linha, status = 'accepted' AS recovered,
        {", ".join(f"CASE WHEN recovered THEN {column} END AS {column}" for column in SALE_COLUMNS)}, recebido_em
    FROM {repaired} WHERE id_linha IN (SELECT id_linha FROM {parsed} WHERE status = 'rejected')"""
    for name, parsed, repaired in (
        ("csv", PARSED_CSV, REPAIRED_CSV),
        ("json", PARSED_JSON, REPAIRED_JSON),
    )
)

_CANONICAL_SPELLING_JOINS = " ".join(f"""LEFT JOIN (
        SELECT spelling, first(spelling) OVER (
            PARTITION BY trim(strip_accents(lower(spelling)), ' ') ORDER BY lines DESC, spelling) AS usual
        FROM (SELECT {name} AS spelling, count(*) AS lines FROM silver WHERE trim({name}, ' ') <> '' GROUP BY ALL)
    ) AS of_{name} ON of_{name}.spelling = {name}""" for name in LABEL_COLUMNS)
STANDARDIZED_SILVER = f"""{LAYER_CTES}
SELECT {", ".join(f"of_{name}.usual AS {name}" if name in LABEL_COLUMNS else name for name in SILVER_COLUMNS)}
FROM silver {_CANONICAL_SPELLING_JOINS}"""

_MASKED_PERSONAL_COLUMNS = ", ".join(
    f"CASE WHEN last_arrival >= TIMESTAMP '2023-03-22' THEN {name} END AS {name}"
    for name in (
        "id_cliente",
        "nome_cliente",
        "genero_cliente",
        "idade_cliente",
        "cidade_cliente",
    )
)
SILVER_WITHOUT_EXPIRED_CUSTOMERS = f"""{LAYER_CTES},
dated AS (
    SELECT *, CASE WHEN id_cliente IS NULL THEN recebido_em
        ELSE max(recebido_em) OVER (PARTITION BY id_cliente) END AS last_arrival
    FROM silver)
SELECT {SILVER} FROM (SELECT * REPLACE ({_MASKED_PERSONAL_COLUMNS}) FROM dated)"""

GOLD_AFTER_WITHDRAWAL = f"""{LAYER_CTES}
SELECT data, categoria_produto, produto, CAST(sum(quantidade) FILTER (stays) AS BIGINT) AS total_itens_vendidos,
    CAST(sum(amount) FILTER (stays) AS DOUBLE) AS faturamento_total, count(id_venda) FILTER (stays) AS qtd_pedidos,
    count(*) FILTER (stays) AS silver_rows, count(*) FILTER (NOT stays) AS withdrawn_rows
FROM (SELECT *, recebido_em < '2024-02-01 12:00:00' OR recebido_em >= '2024-02-03 12:00:00' AS stays FROM silver)
GROUP BY ALL HAVING silver_rows > 0"""


def _sent(path: str, json_types: str, column_type: str) -> str:
    return f"CASE WHEN json_type(object, '{path}') IN ({json_types}) THEN TRY_CAST(object ->> '{path}' AS {column_type}) END"


_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
BRONZE_WITH_NEW_FIELDS = f"""
SELECT bronze.* REPLACE (coalesce(avaliacao, {_sent("$.Nota", _INTEGER_TYPES, "BIGINT")}) AS avaliacao),
    {_sent("$.Cupom", "'VARCHAR'", "VARCHAR")} AS cupom, {_sent("$.Presente", "'BOOLEAN'", "BOOLEAN")} AS presente,
    {_sent("$.Entrega.prazo_dias", _INTEGER_TYPES, "BIGINT")} AS entrega_prazo_dias,
    CASE WHEN json_type(object, '$.Entrega.avisos') = 'ARRAY'
        AND list_has_all(['VARCHAR'], json_type(object, '$.Entrega.avisos[*]'))
        THEN json_extract_string(object, '$.Entrega.avisos[*]') END AS entrega_avisos
FROM ({BRONZE_FROM_JSON}) AS bronze JOIN (SELECT id_linha, object FROM {JSON_OBJECTS}) USING (id_linha)"""
