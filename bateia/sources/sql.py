"""DuckDB SQL reference implementation of the CSV and JSON parsing rules, used for comparison in tests.

Each constant is a subquery that returns every line's `status` and, for accepted lines, the 21 typed fields.
"""

from bateia.schemas import SALE_SCHEMA, SOURCE_SCHEMA

_TYPES = {field.name: field.dataType.simpleString() for field in SALE_SCHEMA}

_CSV_FIELDS = {
    "string": '("(?:[^"]|"")*"|[^",][^,]*|)',
    "bigint": '(-?[0-9]+|"-?[0-9]+"|""|)',
    "double": r'(-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)|"-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"|""|)',
}
_CSV_LINE = "^" + ",".join(_CSV_FIELDS[dtype] for dtype in _TYPES.values()) + "$"
_CSV_TEXTS = {
    name: f"""nullif(CASE WHEN raw.{name} LIKE '"%' THEN replace(raw.{name}[2:-2], '""', '"')
        ELSE raw.{name} END, '')"""
    for name in _TYPES
}
_CSV_VALUES = {
    name: f"TRY_CAST({_CSV_TEXTS[name]} AS {dtype})" for name, dtype in _TYPES.items()
}
_CSV_OVERFLOWS = " OR ".join(
    f"({_CSV_TEXTS[name]} IS NOT NULL AND {_CSV_VALUES[name]} IS NULL)"
    for name in _TYPES
)


def _build_csv_parse_sql(relation: str) -> str:
    return f"""(
    SELECT id_linha, arquivo, recebido_em,
        CASE WHEN linha = '' OR starts_with(linha, 'ID_venda,') THEN 'skipped'
            WHEN NOT regexp_matches(linha, '{_CSV_LINE}') OR {_CSV_OVERFLOWS} THEN 'rejected'
            ELSE 'accepted' END AS status,
        {", ".join(f"{expr} AS {name}" for name, expr in _CSV_VALUES.items())}
    FROM (SELECT *, regexp_extract(linha, '{_CSV_LINE}', {list(_TYPES)}) AS raw FROM {relation}))"""


PARSED_CSV = _build_csv_parse_sql("vendas_csv")

_PRICE_PREFIX_PATTERN = (
    "^((?:" + _CSV_FIELDS["string"].replace("(", "(?:", 1) + ",){10})"
)
_DECIMAL_COMMA_PRICE_PATTERN = (
    """("-?[0-9]+,[0-9]{2}"|(?:-?[0-9]+|"-?[0-9]+"),(?:[0-9]{2}|"[0-9]{2}"))(,.*)$"""
)
REPAIRED_CSV = _build_csv_parse_sql(f"""(
    SELECT * REPLACE (CASE WHEN part.price = '' THEN linha
        ELSE part.head || replace(replace(part.price, '"', ''), ',', '.') || part.tail END AS linha)
    FROM (SELECT *, regexp_extract(linha, '{_PRICE_PREFIX_PATTERN}{_DECIMAL_COMMA_PRICE_PATTERN}', ['head', 'price', 'tail']) AS part
        FROM vendas_csv))""")

JSON_OBJECTS = """(
    SELECT *, CASE WHEN json_valid(linha) AND starts_with(ltrim(linha), '{') THEN CAST(linha AS JSON) END AS object
    FROM vendas_json)"""

_JSON_TYPES = {
    "string": "'VARCHAR'",
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}
_JSON_PATHS = {
    name: f"""'$."{source_name}"'"""
    for name, source_name in zip(_TYPES, SOURCE_SCHEMA.names, strict=True)
}
_JSON_VALUES = {
    name: f"TRY_CAST(json_extract_string(object, {_JSON_PATHS[name]}) AS {dtype})"
    for name, dtype in _TYPES.items()
}
_JSON_TYPE_MISMATCHES = " OR ".join(
    f"""(json_type(object, {_JSON_PATHS[name]}) <> 'NULL'
        AND (json_type(object, {_JSON_PATHS[name]}) NOT IN ({_JSON_TYPES[dtype]}) OR {_JSON_VALUES[name]} IS NULL))"""
    for name, dtype in _TYPES.items()
)

PARSED_JSON = f"""(
    SELECT id_linha, arquivo, recebido_em,
        CASE WHEN linha = '' THEN 'skipped' WHEN object IS NULL OR {_JSON_TYPE_MISMATCHES} THEN 'rejected'
            ELSE 'accepted' END AS status,
        {", ".join(f"{expr} AS {name}" for name, expr in _JSON_VALUES.items())}
    FROM {JSON_OBJECTS})"""

_REPAIRED_TYPE_MISMATCHES = " OR ".join(
    f"""(json_type(object, {_JSON_PATHS[name]}) <> 'NULL' AND ({_JSON_VALUES[name]} IS NULL
        OR json_type(object, {_JSON_PATHS[name]}) NOT IN ({_JSON_TYPES[dtype]})
            AND NOT ('{dtype}' = 'bigint' AND regexp_full_match(object ->> {_JSON_PATHS[name]}, '-?[0-9]+'))))"""
    for name, dtype in _TYPES.items()
)

REPAIRED_JSON = f"""(
    SELECT id_linha, arquivo, recebido_em,
        CASE WHEN object IS NULL OR {_REPAIRED_TYPE_MISMATCHES} THEN 'rejected' ELSE 'accepted' END AS status,
        {", ".join(f"{expr} AS {name}" for name, expr in _JSON_VALUES.items())}
    FROM {JSON_OBJECTS})"""
