"""DuckDB reference queries for the data quality checks and audits with default parameters, used in tests."""

from bateia.plans.sql import DRIFTED_AS_BRONZE, LAYER_CTES, REVENUE, SILVER
from bateia.schemas import SALE_SCHEMA, SOURCE_SCHEMA
from bateia.sources.sql import JSON_OBJECTS, PARSED_CSV, PARSED_JSON

_INVALID_STATE = "uf_cliente IS NULL OR length(uf_cliente) <> 2"

FRESHNESS = f"{LAYER_CTES} SELECT count(*) AS registros_hoje FROM silver WHERE data = DATE '2024-03-20'"

NULL_CATEGORIES = f"""{LAYER_CTES}
SELECT produto, count(*) AS qtd_nulos FROM silver WHERE categoria_produto IS NULL GROUP BY produto
ORDER BY qtd_nulos DESC, produto NULLS LAST"""

INVALID_STATES = f"{LAYER_CTES} SELECT uf_cliente, count(*) AS qtd FROM silver WHERE {_INVALID_STATE} GROUP BY uf_cliente"

QUALITY_GATE = f"""{LAYER_CTES}
SELECT 'bronze_rows' AS check_name, count(*) AS observed, count(*) > 0 AS passed FROM vendas_bronze
UNION ALL SELECT 'row_count_difference', gap, gap = 0
    FROM (SELECT (SELECT count(*) FROM vendas_bronze) - count(*) AS gap FROM silver)
UNION ALL SELECT 'previous_day_rows', count(*), count(*) > 0 FROM silver WHERE data = DATE '2024-03-20'
UNION ALL SELECT 'null_categories', count(*), count(*) = 0 FROM silver WHERE categoria_produto IS NULL
UNION ALL SELECT 'invalid_states', count(*), count(*) = 0 FROM silver WHERE {_INVALID_STATE}"""

LINES_WITHOUT_CATEGORY = (
    f"{LAYER_CTES} SELECT {SILVER} FROM silver WHERE categoria_produto IS NULL"
)

LINES_WITH_INVALID_STATE = (
    f"{LAYER_CTES} SELECT {SILVER} FROM silver WHERE {_INVALID_STATE}"
)

SILVER_ROW_COUNT = f"{LAYER_CTES} SELECT count(*) AS total FROM silver"

SOURCE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{source}' AS camada, count(*) AS total FROM vendas_{source}"
    for source in ("bronze", "csv", "json", "drift")
)

_TEXT_PROFILE = """count(*) FILTER ({0} = '') AS empty_count, CAST(max(length({0})) AS INTEGER) AS max_length,
    CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value"""
_NUMBER_PROFILE = """CAST(NULL AS BIGINT) AS empty_count, CAST(NULL AS INTEGER) AS max_length,
    CAST(min({0}) AS DOUBLE) AS min_value, CAST(max({0}) AS DOUBLE) AS max_value"""
COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, count(*) - count({field.name}) AS null_count,
        count(DISTINCT {field.name}) AS distinct_count,
        (SELECT coalesce(max(n), 0) FROM (SELECT count({field.name}) AS n FROM vendas_bronze GROUP BY {field.name}))
            AS top_count,
        {(_TEXT_PROFILE if field.dataType.simpleString() == "string" else _NUMBER_PROFILE).format(field.name)}
    FROM vendas_bronze""" for field in SALE_SCHEMA)

DATE_TIME_ERRORS = f"""{LAYER_CTES}
SELECT CAST(date_trunc('month', recebido_em) AS DATE) AS arrival_month,
    CASE WHEN data IS NULL THEN 'invalid' WHEN ano IS NULL OR mes IS NULL OR dia IS NULL THEN 'guessed'
        WHEN data > CAST(recebido_em AS DATE) THEN 'future' ELSE 'ok' END AS date_status,
    CASE WHEN raw_time IS NULL THEN 'missing' WHEN horario IS NULL THEN 'invalid' ELSE 'ok' END AS time_status,
    count(*) AS line_count, {REVENUE} AS revenue
FROM silver GROUP BY ALL"""

UNMAPPED_STATES = """
WITH unmapped AS (
    SELECT uf_cliente AS raw_value, count(*) AS line_count FROM vendas_bronze
    WHERE uf_cliente NOT IN (SELECT nome FROM estados) GROUP BY uf_cliente)
SELECT raw_value, line_count, min(sigla) AS suggested_uf
FROM unmapped LEFT JOIN estados
    ON strip_accents(lower(trim(raw_value, ' '))) IN (strip_accents(lower(nome)), lower(sigla))
GROUP BY ALL"""

CATEGORY_GAPS = """
WITH products AS (
    SELECT produto, count(*) AS line_count, count(*) - count(categoria_produto) AS null_rows
    FROM vendas_bronze WHERE produto IS NOT NULL GROUP BY produto),
usual AS (
    SELECT produto, categoria_produto AS usual_category, count(*) AS usual_rows
    FROM vendas_bronze WHERE categoria_produto <> '' GROUP BY produto, categoria_produto
    QUALIFY row_number() OVER (PARTITION BY produto ORDER BY count(*) DESC, categoria_produto) = 1)
SELECT produto, line_count, null_rows, usual_category, coalesce(usual_rows, 0) AS usual_rows,
    categoria AS lookup_category,
    CASE WHEN categoria IS NULL THEN 'missing' WHEN usual_category <> categoria THEN 'conflict' ELSE 'ok' END AS status
FROM products LEFT JOIN usual USING (produto) LEFT JOIN produtos_categorias USING (produto)"""

PRICE_OUTLIERS = """
WITH lines AS (SELECT *, CAST(preco_unitario AS DECIMAL(18, 4)) AS price FROM vendas_bronze),
prices AS (
    SELECT id_produto, list(price ORDER BY price) AS sorted, count(*) AS n FROM lines WHERE price > 0 GROUP BY ALL),
medians AS (SELECT id_produto, sorted[(n + 1) // 2] + sorted[n // 2 + 1] AS twice_median FROM prices)
SELECT id_venda, id_produto, produto, preco_unitario, recebido_em, CAST(twice_median AS DOUBLE) / 2 AS median_price
FROM lines JOIN medians USING (id_produto) WHERE 2 * price > 3 * twice_median OR 6 * price < twice_median"""

# Per drifted column: name, change type, declared and actual types, and expressions counted before and after conversion.
_DRIFT = [
    ("avaliacao", "missing", "'bigint'", "NULL", "NULL", "NULL"),
    ("cupom", "added", "NULL", "'string'", "cupom", "NULL"),
    ("valor_frete", "added", "NULL", "'double'", "valor_frete", "NULL"),
    *(
        (name, "retyped", "'bigint'", "'int'", name, name)
        for name in ("ano", "mes", "dia")
    ),
    ("quantidade", "retyped", "'bigint'", "'string'", "quantidade", "quantidade"),
    (
        "preco_unitario",
        "retyped",
        "'double'",
        "'string'",
        "preco_unitario",
        "preco_unitario",
    ),
]
DRIFT_IMPACT = f"WITH converted AS {DRIFTED_AS_BRONZE}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, '{change}' AS change, {declared_type} AS declared_type, {actual_type} AS found_type,
        delivered AS delivered_values, delivered - kept AS lost_values
    FROM (SELECT count({source_expr}) AS delivered FROM vendas_drift), (SELECT count({converted_expr}) AS kept FROM converted)"""
    for name, change, declared_type, actual_type, source_expr, converted_expr in _DRIFT
)

FILE_AUDIT = f"""
SELECT source_format, arquivo, count(*) AS line_count, count(*) FILTER (status = 'skipped') AS skipped,
    count(*) FILTER (status = 'rejected') AS rejected, count(*) FILTER (status = 'accepted') AS accepted,
    min(id_linha) FILTER (status = 'rejected') AS first_rejected, accepted = 0 AS is_empty
FROM (SELECT 'csv' AS source_format, * FROM {PARSED_CSV} UNION ALL SELECT 'json', * FROM {PARSED_JSON})
GROUP BY source_format, arquivo"""

_TEXT_FIELDS = [
    field.name for field in SOURCE_SCHEMA if field.dataType.simpleString() == "string"
]
JSON_FIELDS = f"""
WITH keys AS (SELECT id_linha, recebido_em, object, unnest(json_keys(object)) AS field_name FROM {JSON_OBJECTS}),
kinds AS (
    SELECT *, CASE json_type(object, '$."' || field_name || '"')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS value_kind
    FROM keys)
SELECT field_name, value_kind, count(DISTINCT id_linha) AS line_count,
    CAST(min(recebido_em) AS DATE) AS first_seen, CAST(max(recebido_em) AS DATE) AS last_seen,
    field_name IN {SOURCE_SCHEMA.names}
        AND value_kind IN ('null', CASE WHEN field_name IN {_TEXT_FIELDS} THEN 'string' ELSE 'number' END) AS expected
FROM kinds GROUP BY field_name, value_kind"""

_DAYS = "(SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-03-20', INTERVAL 1 DAY)) AS DATE) AS data)"

SLA_BY_DAY = f"""{LAYER_CTES}
SELECT data, count(recebido_em) AS line_count,
    count(*) FILTER (recebido_em < data + INTERVAL 26 HOUR) AS on_time_rows, line_count - on_time_rows AS late_rows,
    CAST(max(CAST(recebido_em AS DATE) - data) AS INTEGER) AS max_delay_days, on_time_rows > 0 AS fresh
FROM {_DAYS} LEFT JOIN silver USING (data) GROUP BY data"""

VOLUME_ANOMALIES = f"""{LAYER_CTES},
counts AS (
    SELECT canal_venda, data, count(recebido_em) AS line_count
    FROM (SELECT DISTINCT canal_venda FROM silver WHERE canal_venda IS NOT NULL) CROSS JOIN {_DAYS}
    LEFT JOIN silver USING (canal_venda, data) GROUP BY ALL),
compared AS (
    SELECT day.canal_venda, day.data, day.line_count, median(earlier.line_count) AS baseline
    FROM counts day JOIN counts earlier
        ON earlier.canal_venda = day.canal_venda AND day.data - earlier.data IN (7, 14, 21, 28)
    WHERE day.data >= DATE '2023-01-29' GROUP BY ALL)
SELECT *, CASE WHEN baseline < 10 THEN 'ok' WHEN line_count < baseline / 2 THEN 'low'
    WHEN line_count > baseline * 2 THEN 'high' ELSE 'ok' END AS status
FROM compared"""

CONFLICTING_KEYS = f"""{LAYER_CTES},
pairs(key_column, value_column, key_value, value) AS (
    SELECT 'id_venda', 'data', id_venda::VARCHAR, data::VARCHAR FROM silver
    UNION ALL SELECT 'id_venda', 'id_cliente', id_venda::VARCHAR, id_cliente::VARCHAR FROM silver
    UNION ALL SELECT 'id_venda', 'canal_venda', id_venda::VARCHAR, canal_venda FROM silver
    UNION ALL SELECT 'uf_cliente', 'regiao_cliente', uf_cliente, regiao_cliente FROM silver),
counts AS (SELECT *, count(*) AS lines FROM pairs WHERE key_value IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
SELECT key_column, value_column, key_value, sum(lines)::BIGINT AS line_count, count(*) AS distinct_values,
    first(value ORDER BY lines DESC, value) AS usual_value, line_count - max(lines) AS other_rows
FROM counts GROUP BY key_column, value_column, key_value HAVING distinct_values > 1"""
